SELECT code, side, quote_date, arg_min(price, event_time) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, event_time) AS close_price, count(*) AS quote_count
FROM $priced_quotes GROUP BY ALL
