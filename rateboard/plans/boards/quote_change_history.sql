SELECT code, side, event_time, price, prev_price, $change_ratio AS change_ratio,
       $change_percentage AS change_percentage
FROM (
    SELECT *, price + coalesce(markup, 0) AS marked
    FROM $steps LEFT JOIN $markup_values USING (code, side)
)
