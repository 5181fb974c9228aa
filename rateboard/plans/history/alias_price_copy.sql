WITH quotes AS $quotes
SELECT own.code, own.side, own.event_time,
       CASE WHEN source.code IS NULL THEN own.price ELSE source.price END AS price,
       source.code IS NOT NULL AS copied
FROM quotes AS own
LEFT JOIN (
    SELECT 'USDIRRt' AS code, side, event_time, price FROM quotes
    WHERE code = 'USDIRR' AND side IN ('buy', 'sell')
) AS source USING (code, side, event_time)
