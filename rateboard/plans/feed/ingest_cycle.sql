SELECT code, side, event_time, price FROM $loaded_quotes
