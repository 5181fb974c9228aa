WITH peaks AS (
    SELECT code, date_trunc('month', quote_date)::DATE AS month_start, price,
           max(price) OVER (PARTITION BY code, month_start ORDER BY event_time) AS peak
    FROM $priced_sells
), falls AS (
    SELECT code, month_start, max((peak - price) / peak) AS max_drawdown FROM peaks GROUP BY ALL
), moves AS (
    SELECT code, date_trunc('month', quote_date)::DATE AS month_start,
           count(day_return) AS return_days, stddev_samp(day_return) AS volatility
    FROM $closes GROUP BY ALL
)
SELECT * FROM moves JOIN falls USING (code, month_start)
