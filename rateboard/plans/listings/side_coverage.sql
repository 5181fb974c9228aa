WITH quoted AS (
    SELECT code, side, count(*) AS quotes, max(event_time) AS last_time FROM $quotes GROUP BY ALL
), listed AS (
    SELECT code, unnest((SELECT list(DISTINCT side) FROM quoted)) AS side FROM quoted
    UNION
    SELECT code, side FROM markups
)
SELECT code, side, coalesce(quotes, 0) AS quote_count, last_time,
       stored.code IS NOT NULL AS has_markup, markup
FROM listed
LEFT JOIN quoted USING (code, side)
LEFT JOIN $markup_values AS stored USING (code, side)
