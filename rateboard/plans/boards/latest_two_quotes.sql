SELECT code, side, event_time, price, prev_time, prev_price FROM $steps WHERE next_time IS NULL
