SELECT code, side, last_update, amount AS price_text, $number AS price,
       $feed_time AS event_time, event_time::DATE AS quote_date
FROM (SELECT code, side, last_update, price AS amount FROM quote_history)
WHERE event_time IS NOT NULL
