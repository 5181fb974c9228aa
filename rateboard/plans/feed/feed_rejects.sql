SELECT poll_id, 0::BIGINT AS entry_no, NULL::VARCHAR AS code, payload AS raw_text,
       CASE WHEN coalesce(payload, '') = '' THEN 'no payload'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
                 OR json_type(document, '$.meta') NOT IN ('OBJECT', 'NULL')
                 OR json_type(document, '$.data') NOT IN ('OBJECT', 'NULL')
                 OR NOT list_has_all(['OBJECT', 'NULL'], json_type(document, '$.data.*'))
                 THEN 'not a JSON document in the feed''s shape'
            WHEN (document ->> '$.meta.time') IS NULL THEN 'no meta.time'
            ELSE 'no data' END AS reason
FROM $polls WHERE NOT readable
UNION ALL
SELECT poll_id, entry_no, code, last_update, 'no valid time' FROM $entries
WHERE code IS NOT NULL AND event_time IS NULL
