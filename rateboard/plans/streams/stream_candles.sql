SELECT code, side, date_trunc('hour', event_time) AS hour_start,
       arg_min(price, event_time) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, event_time) AS close_price, count(*) AS quote_count
FROM $first_arrivals WHERE price > 0 GROUP BY ALL
