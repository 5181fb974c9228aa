WITH board_quotes AS $stream_history, board_markups AS $markup_values
SELECT * FROM $boards
