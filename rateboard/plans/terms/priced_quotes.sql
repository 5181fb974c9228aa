SELECT * FROM $quotes WHERE price > 0
