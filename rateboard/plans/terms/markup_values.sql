SELECT code, side, $number AS markup FROM (SELECT code, side, markup AS amount FROM markups)
