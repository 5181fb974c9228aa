SELECT code, side, last_update, price_text AS price,
       row_number() OVER (ORDER BY event_time DESC, code, side) AS place
FROM $quotes QUALIFY place <= 100
