WITH quotes AS $quotes
SELECT code, event_time, buys.price AS buy_price, sells.price AS sell_price,
       buys.side IS NOT NULL AS has_buy, sells.side IS NOT NULL AS has_sell,
       sells.price - buys.price AS spread
FROM (SELECT * FROM quotes WHERE side = 'buy') AS buys
FULL JOIN (SELECT * FROM quotes WHERE side = 'sell') AS sells USING (code, event_time)
