SELECT offer.arrival_id, code, side, event_time, offer.price AS offered_price,
       kept.price AS kept_price,
       CASE WHEN kept.arrival_id IS NULL THEN 'history' ELSE 'arrival' END AS kept_from
FROM $arrivals AS offer JOIN $append_new_quotes AS kept USING (code, side, event_time)
WHERE offer.price IS DISTINCT FROM kept.price
