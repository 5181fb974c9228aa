WITH periods AS (
    SELECT *, lead(event_time) OVER (PARTITION BY code, side ORDER BY event_time) AS ended
    FROM $priced_quotes
), days AS (
    SELECT *, unnest(range(quote_date::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight FROM periods
), shares AS (
    SELECT *, date_diff('second', greatest(event_time, midnight),
                        least(ended, midnight + INTERVAL 1 DAY)) AS stood
    FROM days
)
SELECT code, side, midnight::DATE AS price_date, sum(stood)::BIGINT AS covered_seconds,
       sum(price::DOUBLE * stood) / sum(stood) AS mean_price
FROM shares GROUP BY ALL
