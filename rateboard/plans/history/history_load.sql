SELECT code, side, event_time, last_update, quote_date, price FROM $quotes
