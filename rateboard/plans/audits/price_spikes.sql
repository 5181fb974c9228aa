WITH surrounded AS (
    SELECT *, list_sort(list(price) OVER (
        PARTITION BY code, side ORDER BY event_time
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS around
    FROM $priced_quotes
)
SELECT code, side, event_time, price,
       (around[(len(around) + 1) // 2] + around[len(around) // 2 + 1]) * 0.5 AS median_price,
       len(around) AS neighbours
FROM surrounded
WHERE neighbours >= 4 AND (price > median_price * 2 OR price * 2 < median_price)
