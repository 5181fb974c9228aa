WITH ranked AS (
    SELECT DISTINCT code, event_time, series_rank FROM $recency_ranks
    WHERE side IN ('buy', 'sell') AND series_rank <= 2
), moments AS (
    SELECT * FROM ranked JOIN $aligned_sides USING (code, event_time)
), combined AS (
    SELECT code, now.event_time, earlier.event_time AS prev_time,
           unnest((SELECT list(DISTINCT side) FROM $quotes)) AS side,
           now.buy_price + coalesce(total_buy, 0) AS marked_buy, earlier.buy_price AS prev_buy,
           now.sell_price + coalesce(total_sell, 0) AS marked_sell, earlier.sell_price AS prev_sell
    FROM (SELECT * FROM moments WHERE series_rank = 1) AS now
    LEFT JOIN (SELECT * FROM moments WHERE series_rank = 2) AS earlier USING (code)
    LEFT JOIN $markup_matrix USING (code)
), sided AS (
    SELECT *, CASE side WHEN 'buy' THEN marked_buy WHEN 'sell' THEN marked_sell END AS marked,
           CASE side WHEN 'buy' THEN prev_buy WHEN 'sell' THEN prev_sell END AS prev_price
    FROM combined
)
SELECT code, side, event_time, prev_time, $display_price AS final_price,
       CASE WHEN prev_buy > marked_buy OR prev_sell > marked_sell THEN 'positive'
            WHEN prev_buy < marked_buy OR prev_sell < marked_sell THEN 'negative'
            ELSE 'no change' END AS change_direction,
       $change_percentage AS change_percentage
FROM sided
