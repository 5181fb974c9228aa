SELECT code, side, last_update, price,
       to_json({'code': code, 'type': side, 'price': price, 'lastUpdate': last_update})::VARCHAR
       AS json_line
FROM quote_history
