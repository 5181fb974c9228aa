SELECT last_update, textvalue, enabled FROM promotions
UNION ALL
SELECT last_update, textvalue, true FROM $accepted_posts
