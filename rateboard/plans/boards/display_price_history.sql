SELECT code, side, event_time, marked AS marked_price,
       CASE WHEN side IN ('buy', 'sell') THEN $display_price END AS display_price
FROM (
    SELECT *, price + coalesce(markup, 0) AS marked
    FROM $quotes LEFT JOIN $markup_values USING (code, side)
)
