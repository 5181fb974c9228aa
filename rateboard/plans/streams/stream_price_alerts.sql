WITH replacing AS (
    SELECT * FROM $arrivals WHERE price > 0
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY code, side ORDER BY arrival_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT arrival_id, code, side, event_time, price, lag(event_time) OVER series AS prev_time,
       lag(price) OVER series AS prev_price
FROM replacing
WINDOW series AS (PARTITION BY code, side ORDER BY arrival_id)
QUALIFY abs(price - prev_price) * 50 >= prev_price
