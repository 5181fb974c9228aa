-- Both boards, from the tables board_quotes and board_markups of the enclosing query.
SELECT code, side, CASE WHEN contains(code, 'IRR') THEN 'price' ELSE 'parity' END AS board,
       event_time, price + coalesce(markup, 0) AS final_price, $change_ratio AS change_ratio
FROM (
    SELECT *, lag(price) OVER series AS prev_price FROM board_quotes
    WINDOW series AS (PARTITION BY code, side ORDER BY event_time)
    QUALIFY lead(event_time) OVER series IS NULL
)
LEFT JOIN board_markups USING (code, side)
