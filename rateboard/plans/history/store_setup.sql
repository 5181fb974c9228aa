WITH codes AS (
    SELECT unnest(['USDIRR', 'EURIRR', 'TRYIRR', 'GBPIRR', 'CHFIRR', 'AUDIRR', 'CADIRR', 'USDIRRt'])
           AS code
), defaults AS (
    SELECT code, unnest(['buy', 'sell']) AS side FROM codes
)
SELECT * FROM $markup_values
UNION ALL
SELECT code, side, CASE WHEN side = 'buy' OR code = 'USDIRR' THEN 200 ELSE 150 END
FROM defaults ANTI JOIN markups USING (code, side)
