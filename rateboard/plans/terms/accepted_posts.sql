WITH posts AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS document,
           make_timestamp(epoch_us(received_at))::VARCHAR || '+00' AS last_update
    FROM promo_requests WHERE kind = 'post'
)
SELECT request_id, last_update, document ->> 'textvalue' AS textvalue FROM posts
WHERE json_type(document, 'textvalue') = 'VARCHAR'
  AND last_update NOT IN (SELECT last_update FROM promotions)
QUALIFY row_number() OVER (PARTITION BY last_update ORDER BY request_id) = 1
