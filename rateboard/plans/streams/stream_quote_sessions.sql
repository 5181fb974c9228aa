WITH pauses AS (
    SELECT code, event_time,
           event_time - lag(event_time) OVER (PARTITION BY code ORDER BY event_time) AS pause
    FROM $arrivals
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES) OVER (
        PARTITION BY code ORDER BY event_time) AS session_no
    FROM pauses
)
SELECT code, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS arrivals
FROM numbered GROUP BY code, session_no
