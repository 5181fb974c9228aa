SELECT code, side, event_time, price FROM $quotes ANTI JOIN $arrivals USING (code, side, event_time)
