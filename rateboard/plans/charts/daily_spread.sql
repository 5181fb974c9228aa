WITH days AS (
    SELECT code, event_time::DATE AS quote_date, count(*) AS pairs, min(spread) AS min_spread,
           max(spread) AS max_spread, sum((spread * 1000000)::HUGEINT) AS millionths
    FROM $aligned_sides WHERE buy_price > 0 AND sell_price > 0 GROUP BY ALL
)
SELECT code, quote_date, pairs, min_spread, max_spread,
       (sign(millionths) * ((2 * abs(millionths) + pairs) // (2 * pairs)))::DECIMAL(21, 0)
       * 0.000001 AS mean_spread,
       mean_spread + coalesce(total_sell - total_buy, 0) AS board_spread
FROM days LEFT JOIN $markup_matrix USING (code)
