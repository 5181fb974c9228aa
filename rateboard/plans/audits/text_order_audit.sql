WITH by_text AS (
    SELECT code, side, last_update AS text_last_update, $number AS text_price
    FROM (SELECT code, side, last_update, price AS amount FROM quote_history)
    QUALIFY row_number() OVER (PARTITION BY code, side ORDER BY last_update DESC) = 1
), by_time AS (
    SELECT code, side, last_update AS true_last_update, price AS true_price FROM $steps
    WHERE next_time IS NULL
)
SELECT * FROM by_text LEFT JOIN by_time USING (code, side)
WHERE text_last_update IS DISTINCT FROM true_last_update
