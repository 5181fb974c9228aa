WITH numbered AS (
    SELECT *, count(*) FILTER (price IS DISTINCT FROM prev_price) OVER (
        PARTITION BY code, side ORDER BY event_time) AS run_no
    FROM $steps
)
SELECT code, side, min(event_time) AS run_start, max(event_time) AS run_end, price,
       count(*) AS quote_count, last(next_time ORDER BY event_time) AS replaced_at
FROM numbered GROUP BY code, side, run_no, price
