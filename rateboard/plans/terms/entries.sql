WITH members AS (
    SELECT poll_id, fetched_at, unnest(json_extract(document, '$.data.*')) AS entry,
           generate_subscripts(json_extract(document, '$.data.*'), 1) AS entry_no
    FROM $polls WHERE readable
), fields AS (
    SELECT *, entry ->> 'code' AS code, entry ->> 'tarih' AS last_update,
           list_transform([entry ->> 'alis', entry ->> 'satis'], lambda amount: $number) AS prices
    FROM members
)
SELECT *, prices[1] AS buy, prices[2] AS sell, $feed_time AS event_time FROM fields
