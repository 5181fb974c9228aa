SELECT code, side, price + coalesce(stored.markup, 0) AS old_price,
       price + coalesce(updated.markup, 0) AS new_price, new_price - old_price AS difference
FROM $latest_two_quotes
LEFT JOIN $markup_values AS stored USING (code, side)
LEFT JOIN $markup_upsert AS updated USING (code, side)
WHERE old_price <> new_price
