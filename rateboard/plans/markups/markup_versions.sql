WITH settings AS (
    SELECT code, side, markup, NULL AS valid_from, NULL AS request_id FROM $markup_values
    UNION ALL
    SELECT code, side, markup, received_at, request_id FROM $markup_items
    QUALIFY row_number() OVER (PARTITION BY request_id, code, side ORDER BY item_no DESC) = 1
), changes AS (
    SELECT * FROM settings
    WINDOW series AS (PARTITION BY code, side ORDER BY valid_from NULLS FIRST, request_id)
    QUALIFY row_number() OVER series = 1 OR markup IS DISTINCT FROM lag(markup) OVER series
)
SELECT code, side, row_number() OVER versions AS version_no, markup, valid_from,
       lead(valid_from) OVER versions AS valid_to, request_id
FROM changes
WINDOW versions AS (PARTITION BY code, side ORDER BY valid_from NULLS FIRST, request_id)
