SELECT * FROM $priced_quotes WHERE side = 'sell'
