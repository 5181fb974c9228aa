SELECT code, side, event_time,
       row_number() OVER (PARTITION BY code, side ORDER BY event_time DESC) AS series_rank,
       row_number() OVER (ORDER BY event_time DESC, code, side) AS global_rank,
       count(*) OVER () AS total_rows
FROM $quotes
