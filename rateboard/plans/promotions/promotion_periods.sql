WITH starts AS (
    SELECT last_update, TRY_CAST(left(last_update, -3) AS TIMESTAMP) AS shown_from FROM promotions
    WHERE regexp_full_match(last_update, '\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(\.\d{1,6})?\+00')
      AND last_update[12:13] < '24' AND shown_from IS NOT NULL
), periods AS (
    SELECT *, lead(shown_from) OVER (ORDER BY shown_from, last_update) AS shown_until FROM starts
)
SELECT periods.*, count(code) AS quote_count, count(DISTINCT code) AS instruments
FROM periods
LEFT JOIN $quotes
       ON event_time >= shown_from AND event_time < coalesce(shown_until, TIMESTAMP 'infinity')
GROUP BY ALL
