WITH board_quotes AS $quotes, board_markups AS $markup_values
SELECT code, side, final_price, strftime(event_time, '%d-%m-%Y %H:%M:%S') AS last_update,
       change_ratio
FROM $boards WHERE board = 'parity'
