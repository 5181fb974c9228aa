WITH staged AS (
    SELECT 1 AS stage, * FROM (
        WITH loaded AS $quotes, board_quotes AS $corrected_quotes, board_markups AS $markup_values
        SELECT * FROM $boards
    )
    UNION ALL
    SELECT 2, * FROM (
        WITH board_quotes AS $ingest_cycle, board_markups AS $markup_upsert SELECT * FROM $boards
    )
    UNION ALL
    SELECT 3, * FROM $full_refresh
), earlier AS (
    SELECT stage + 1 AS stage, code, side, board, event_time AS old_time, final_price AS old_price,
           change_ratio AS old_ratio
    FROM staged WHERE stage < 3
)
SELECT stage, code, side,
       CASE WHEN old_time IS NULL THEN 'added' WHEN event_time IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       board, event_time, final_price, change_ratio
FROM staged FULL JOIN earlier USING (stage, code, side, board)
WHERE event_time IS DISTINCT FROM old_time OR final_price IS DISTINCT FROM old_price
   OR change_ratio IS DISTINCT FROM old_ratio
