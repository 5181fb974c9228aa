WITH board_quotes AS (
    SELECT * FROM $ingest_cycle
    QUALIFY row_number() OVER (ORDER BY event_time DESC, code, side) <= count(*) OVER () // 10
), board_markups AS $markup_upsert
SELECT * FROM $boards
