SELECT code, side, event_time, event_time::DATE AS quote_date, price FROM $append_new_quotes
