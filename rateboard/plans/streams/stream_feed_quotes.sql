SELECT poll_id, entry_no, unnest(['buy', 'sell']) AS side, code, event_time, unnest(prices) AS price
FROM $entries WHERE code IS NOT NULL AND event_time IS NOT NULL
