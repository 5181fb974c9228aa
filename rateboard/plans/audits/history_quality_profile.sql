WITH parsed AS (
    SELECT code, amount, $number AS price, $feed_time AS event_time
    FROM (SELECT code, last_update, price AS amount FROM quote_history)
)
SELECT code, count(*) AS row_count, count(*) - count(event_time) AS bad_times,
       count(*) - count(amount) AS null_prices, count(amount) - count(price) AS bad_prices,
       count(*) FILTER (price <= 0) AS nonpositive_prices,
       count(event_time) FILTER (price > 0) AS clean_rows
FROM parsed GROUP BY code
