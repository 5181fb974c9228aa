SELECT * FROM $arrivals
QUALIFY row_number() OVER (PARTITION BY code, side, event_time ORDER BY arrival_id) = 1
