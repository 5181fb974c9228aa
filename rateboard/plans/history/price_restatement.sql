WITH latest AS (
    SELECT * FROM $arrivals
    QUALIFY row_number() OVER (PARTITION BY code, side, event_time ORDER BY arrival_id DESC) = 1
)
SELECT code, side, event_time,
       CASE WHEN arrival_id IS NULL THEN stored.price ELSE latest.price END AS price,
       arrival_id IS NOT NULL AND latest.price IS DISTINCT FROM stored.price AS changed
FROM $quotes AS stored LEFT JOIN latest USING (code, side, event_time)
