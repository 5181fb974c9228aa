SELECT poll_id, entry_no, code, buy, sell, last_update FROM $entries WHERE code IS NOT NULL
