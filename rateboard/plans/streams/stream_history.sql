WITH winners AS (
    SELECT code, event_time, sell FROM $entries WHERE code IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, event_time ORDER BY poll_id, entry_no) = 1
)
SELECT code, unnest(['buy', 'sell']) AS side, event_time,
       CASE WHEN found THEN other ELSE sell END AS price
FROM winners LEFT JOIN (
    SELECT 'USDIRRt' AS code, event_time, sell AS other, true AS found FROM winners
    WHERE code = 'USDIRR'
) USING (code, event_time)
