SELECT code, event_time, price, count(*) OVER band AS quote_count,
       min(price) OVER band AS low_price, max(price) OVER band AS high_price,
       avg(price) OVER band AS mean_price
FROM $priced_sells
WINDOW band AS (PARTITION BY code ORDER BY event_time
                RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)
