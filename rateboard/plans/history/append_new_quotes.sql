SELECT code, side, event_time, price, NULL::BIGINT AS arrival_id FROM $quotes
UNION ALL
SELECT code, side, event_time, price, arrival_id
FROM $first_arrivals ANTI JOIN $quotes USING (code, side, event_time)
