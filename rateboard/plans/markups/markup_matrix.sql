SELECT code, list({'side': side, 'markup': markup} ORDER BY side) AS sides,
       coalesce(max(markup) FILTER (side = 'buy'), 0) AS total_buy,
       coalesce(max(markup) FILTER (side = 'sell'), 0) AS total_sell
FROM $markup_values GROUP BY code
