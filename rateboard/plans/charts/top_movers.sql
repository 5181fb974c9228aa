WITH moves AS (
    SELECT *, sign(marked - prev_price) * $change_percentage AS change_percentage
    FROM (SELECT *, close_price AS marked, prev_close AS prev_price FROM $closes)
    WHERE prev_close IS NOT NULL
)
SELECT quote_date, $category AS category,
       row_number() OVER (
           PARTITION BY quote_date, category ORDER BY abs(change_percentage) DESC, code) AS place,
       code, close_price, prev_close, change_percentage
FROM moves QUALIFY place <= 5
