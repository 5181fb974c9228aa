SELECT DISTINCT arrival_id, make_timestamp(epoch_us(received)) AS received_at, code, side,
       last_update, amount AS price_text, $number AS price, $feed_time AS event_time
FROM (SELECT * RENAME (price AS amount, received_at AS received) FROM quote_arrivals)
WHERE code IS NOT NULL AND side IS NOT NULL AND event_time IS NOT NULL
