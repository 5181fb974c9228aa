SELECT last_update, textvalue, enabled FROM promotions ORDER BY last_update DESC LIMIT 1
