WITH parsed AS (
    SELECT DISTINCT poll_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, payload,
           CASE WHEN json_valid(payload) THEN payload END AS document
    FROM feed_polls
)
SELECT *, coalesce(
    json_type(document, '$.meta.time') <> 'NULL' AND json_type(document, '$.data') = 'OBJECT'
    AND list_has_all(['OBJECT', 'NULL'], json_type(document, '$.data.*')), false) AS readable
FROM parsed
