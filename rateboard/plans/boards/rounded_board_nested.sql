WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY code ORDER BY event_time DESC, side, prev_time DESC) AS place
    FROM $rounded_board
), sides AS (
    SELECT code, side, arg_min(final_price, place) AS price FROM placed GROUP BY ALL
), lists AS (
    SELECT code, list({'side': side, 'price': price} ORDER BY side) AS prices
    FROM sides GROUP BY code
)
SELECT code, $category AS category, $slug AS slug,
       strftime(event_time, '%d-%m-%Y %H:%M:%S') AS last_update,
       change_direction, change_percentage, prices
FROM placed JOIN lists USING (code) WHERE place = 1
