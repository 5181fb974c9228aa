WITH latest AS (
    SELECT base, counter, side, arg_max(price, event_time)::DOUBLE AS price
    FROM $pair_quotes GROUP BY ALL
), rates AS (
    SELECT given, got, max(rate) AS rate FROM (
        SELECT base AS given, counter AS got, price AS rate FROM latest WHERE side = 'buy'
        UNION ALL
        SELECT counter, base, 1 / price FROM latest WHERE side = 'sell'
    ) WHERE given <> got GROUP BY ALL
)
SELECT a.given AS currency_a, b.given AS currency_b, c.given AS currency_c,
       a.rate * b.rate * c.rate AS gain
FROM rates AS a
JOIN rates AS b ON b.given = a.got
JOIN rates AS c ON c.given = b.got AND c.got = a.given
WHERE a.given < least(b.given, c.given) AND round(gain, 14) > 1.001
