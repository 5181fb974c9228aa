-- Each quote with its neighbours in its series.
SELECT *, lag(event_time) OVER series AS prev_time, lag(price) OVER series AS prev_price,
       lead(event_time) OVER series AS next_time
FROM $quotes
WINDOW series AS (PARTITION BY code, side ORDER BY event_time)
