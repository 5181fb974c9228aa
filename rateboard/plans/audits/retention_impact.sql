SELECT code, side, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS removed,
       min(event_time) FILTER (stays) AS oldest_kept,
       CASE WHEN kept = 0 THEN 'vanishes'
            WHEN kept = 1 AND removed > 0 THEN 'loses_previous'
            ELSE 'none' END AS effect
FROM (SELECT *, global_rank <= total_rows // 10 AS stays FROM $recency_ranks)
GROUP BY code, side
