WITH settings AS (
    SELECT * FROM $markup_items
    QUALIFY row_number() OVER (
        PARTITION BY code, side, received_at ORDER BY request_id DESC, item_no DESC) = 1
)
SELECT arrival_id, code, side, price, coalesce(settings.markup, stored.markup, 0) AS markup,
       request_id, price + coalesce(settings.markup, stored.markup, 0) AS final_price
FROM $arrivals
ASOF LEFT JOIN settings USING (code, side, received_at)
LEFT JOIN $markup_values AS stored USING (code, side)
