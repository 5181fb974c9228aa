SELECT code, side, event_time AS gap_start, gap_end,
       date_diff('second', event_time, gap_end) AS gap_seconds, next_time IS NULL AS still_silent
FROM (SELECT *, coalesce(next_time, max(event_time) OVER ()) AS gap_end FROM $steps)
WHERE gap_seconds > 48 * 3600
