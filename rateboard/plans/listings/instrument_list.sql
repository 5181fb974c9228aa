SELECT DISTINCT code FROM quote_history
