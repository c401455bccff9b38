-- uses: valued_balance
SELECT * FROM valued_balance
QUALIFY row_number() OVER (PARTITION BY book_id, account ORDER BY date DESC) = 1
