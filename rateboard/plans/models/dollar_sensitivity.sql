WITH returns AS $returns, shared AS (
    SELECT own.code, dollar.day_return AS x, own.day_return AS y
    FROM returns AS own JOIN returns AS dollar USING (quote_date)
    WHERE dollar.code = 'USDIRR' AND own.code <> 'USDIRR'
), fits AS (
    SELECT code, count(*) AS shared_days, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM shared GROUP BY code HAVING shared_days >= 10 AND min(x) < max(x)
)
SELECT code, shared_days, slope,
       sqrt(sum((y - intercept - slope * x) ** 2) / (shared_days - 2)) AS residual_sd
FROM shared JOIN fits USING (code) GROUP BY code, shared_days, slope
