SELECT *,
       row_number() OVER (ORDER BY event_time DESC, code, side) <= count(*) OVER () // 10 AS is_live
FROM $history_retention
