WITH board_quotes AS $quotes, board_markups AS $markup_values, shown AS $boards
SELECT code, buys.event_time AS buy_time, sells.event_time AS sell_time,
       buys.final_price AS final_buy, sells.final_price AS final_sell,
       final_buy - final_sell AS loss
FROM shown AS buys JOIN shown AS sells USING (code)
WHERE buys.side = 'buy' AND sells.side = 'sell' AND final_buy > final_sell
