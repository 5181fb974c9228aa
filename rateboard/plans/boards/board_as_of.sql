WITH known AS (
    SELECT code, side, event_time, price, NULL AS arrival_id FROM $quotes
    UNION ALL
    SELECT code, side, event_time, price, arrival_id FROM $arrivals
    WHERE received_at <= TIMESTAMP '2024-02-24 12:00:00'
), newest AS (
    SELECT * FROM known WHERE event_time <= TIMESTAMP '2024-02-24 12:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY code, side ORDER BY event_time DESC, arrival_id NULLS FIRST) = 1
), requested AS (
    SELECT * FROM $markup_items WHERE received_at <= TIMESTAMP '2024-02-24 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY code, side ORDER BY request_id DESC, item_no DESC) = 1
)
SELECT code, side, event_time, price, coalesce(requested.markup, stored.markup, 0) AS markup,
       price + coalesce(requested.markup, stored.markup, 0) AS final_price
FROM newest
LEFT JOIN requested USING (code, side)
LEFT JOIN $markup_values AS stored USING (code, side)
