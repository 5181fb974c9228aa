SELECT code, side, markup, request_id
FROM (SELECT * FROM $markup_values UNION ALL BY NAME SELECT * FROM $markup_items)
QUALIFY row_number() OVER (
    PARTITION BY code, side ORDER BY request_id DESC NULLS LAST, item_no DESC) = 1
