WITH board_quotes AS (
    SELECT code, side, last_update AS event_time, $number AS price
    FROM (SELECT code, side, last_update, price AS amount FROM quote_history)
), board_markups AS $markup_values
SELECT * RENAME (event_time AS last_update) FROM $boards
