SELECT * FROM price WHERE date <= DATE '2023-06-30'
