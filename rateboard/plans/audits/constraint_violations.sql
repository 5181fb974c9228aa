SELECT code, side, last_update,
       CASE WHEN code IS NULL OR side IS NULL OR last_update IS NULL THEN 'not_null'
            WHEN count(*) > 1 THEN 'primary_key' END AS violation,
       count(*) AS row_count, count(*) FILTER (is_stored) AS stored_rows
FROM (
    SELECT code, side, last_update, true AS is_stored FROM quote_history
    UNION ALL
    SELECT code, side, last_update, false FROM quote_arrivals
)
GROUP BY code, side, last_update HAVING violation IS NOT NULL
