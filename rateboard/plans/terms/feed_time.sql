-- The column last_update as a time, or null.
CASE WHEN regexp_full_match(last_update, '\d\d-\d\d-\d{4} \d\d:\d\d:[0-5]\d')
          AND last_update[7:10] >= '1900' AND last_update[12:13] < '24'
     THEN try_strptime(last_update, '%d-%m-%Y %H:%M:%S') END
