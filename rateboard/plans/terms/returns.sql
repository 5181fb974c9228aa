SELECT code, quote_date, day_return FROM $closes WHERE abs(day_return) <= 0.5
