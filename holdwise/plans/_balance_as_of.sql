SELECT * FROM balance WHERE date <= DATE '2023-06-30'
