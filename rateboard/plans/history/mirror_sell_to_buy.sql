SELECT code, side, event_time,
       CASE WHEN side = 'buy' AND has_sell THEN sell_price ELSE price END AS price,
       side = 'buy' AND has_sell AS copied
FROM $quotes LEFT JOIN $aligned_sides USING (code, event_time)
