-- The column marked, rounded for display.
CASE WHEN code <> 'TRYIRR' THEN round(marked * 0.1) * 10
     WHEN marked % 10 < 3 THEN floor(marked * 0.1) * 10
     WHEN marked % 10 > 7 THEN ceil(marked * 0.1) * 10
     ELSE round(marked * 0.2) * 5
END::DECIMAL(21, 6)
