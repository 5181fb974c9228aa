SELECT last_update, textvalue, NOT coalesce(bool_or(enabled) OVER (), false) AS enabled
FROM promotions
