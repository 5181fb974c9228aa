WITH arrivals AS $arrivals
SELECT buys.arrival_id AS buy_id, sells.arrival_id AS sell_id, code, event_time,
       sells.price - buys.price AS spread
FROM arrivals AS buys JOIN arrivals AS sells USING (code, event_time)
WHERE buys.side = 'buy' AND sells.side = 'sell'
  AND abs(epoch_us(buys.received_at) - epoch_us(sells.received_at)) <= 600000000
