-- The table loaded of the enclosing query, after the alias and the buy-price correction.
WITH aliased AS (
    SELECT code, side, event_time, CASE WHEN found THEN other ELSE price_text END AS price_text
    FROM loaded LEFT JOIN (
        SELECT 'USDIRRt' AS code, side, event_time, price_text AS other, true AS found FROM loaded
        WHERE code = 'USDIRR' AND side IN ('buy', 'sell')
    ) USING (code, side, event_time)
), mirrored AS (
    SELECT code, side, event_time, CASE WHEN found THEN other ELSE price_text END AS amount
    FROM aliased LEFT JOIN (
        SELECT code, 'buy' AS side, event_time, price_text AS other, true AS found FROM aliased
        WHERE side = 'sell'
    ) USING (code, side, event_time)
)
SELECT code, side, event_time, $number AS price, amount AS price_text FROM mirrored
