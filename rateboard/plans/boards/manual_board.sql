SELECT code, $category AS category, $slug AS slug, '01-03-2024 12:00:00' AS last_update,
       'no change' AS change_direction, 0::DECIMAL(25, 2) AS change_percentage,
       list({'side': side, 'price': markup} ORDER BY side) AS prices
FROM $markup_values GROUP BY code
