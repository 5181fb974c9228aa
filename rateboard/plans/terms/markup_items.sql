-- The items of the valid markup requests.
WITH requests AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM markup_requests
), listed AS (
    SELECT request_id, received_at, unnest(json_extract(document, '$[*]')) AS item,
           generate_subscripts(json_extract(document, '$[*]'), 1) AS item_no
    FROM requests
), items AS (
    SELECT *, item ->> 'code' AS code, item ->> 'type' AS side, item ->> 'value' AS amount
    FROM listed
), typed AS (
    SELECT *, $number AS markup,
           json_type(item, 'code') = 'VARCHAR' AND json_type(item, 'type') = 'VARCHAR' AS named
    FROM items
)
SELECT request_id, received_at, item_no, code, side, markup FROM typed
QUALIFY bool_and(coalesce(named, false) AND markup IS NOT NULL) OVER (PARTITION BY request_id)
