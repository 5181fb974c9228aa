SELECT event_time, price FROM $quotes WHERE code = 'USDIRR' AND side = 'sell'
