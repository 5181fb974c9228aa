SELECT code, $category AS category,
       CASE WHEN contains(code, 'IRR') THEN 'price' ELSE 'parity' END AS board, $slug AS slug,
       min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS quote_count,
       count(DISTINCT quote_date) AS active_days
FROM $quotes GROUP BY code
