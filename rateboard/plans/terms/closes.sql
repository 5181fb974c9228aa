WITH days AS (
    SELECT code, quote_date, arg_max(price, event_time) AS close_price
    FROM $priced_sells GROUP BY ALL
)
SELECT today.*, yesterday.close_price AS prev_close,
       ln(today.close_price / yesterday.close_price) AS day_return
FROM days AS today
LEFT JOIN days AS yesterday
       ON yesterday.code = today.code AND yesterday.quote_date = today.quote_date - 1
