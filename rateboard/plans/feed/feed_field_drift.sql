WITH fields AS (
    SELECT poll_id, fetched_at, unnest(json_keys(entry)) AS field_name,
           unnest(json_type(entry, '$.*')) AS kind
    FROM $entries
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS entries, count(DISTINCT poll_id) AS polls,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY ALL
