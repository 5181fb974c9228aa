SELECT code, side, event_time, price FROM $quotes
QUALIFY row_number() OVER (ORDER BY event_time DESC, code, side) <= count(*) OVER () // 10
