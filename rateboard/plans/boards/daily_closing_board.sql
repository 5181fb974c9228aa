WITH days AS (
    SELECT code, side,
           unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE AS day
    FROM $quotes GROUP BY code, side
), shown AS (
    SELECT steps.*, day FROM days
    ASOF JOIN $steps AS steps
           ON days.code = steps.code AND days.side = steps.side
          AND day + INTERVAL 1 DAY > event_time
)
SELECT code, side, day AS board_date, event_time, price + coalesce(markup, 0) AS final_price,
       $change_ratio AS change_ratio
FROM shown LEFT JOIN $markup_values USING (code, side)
