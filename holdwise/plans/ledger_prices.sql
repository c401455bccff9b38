-- uses: _ledger_classified
SELECT row_number() OVER (ORDER BY date, book_id, file, line_no) AS id, date, account AS currency,
       CAST(amount_number AS DECIMAL(17, 8)) AS amount_number, currency AS amount_currency, book_id, file, line_no
FROM _ledger_classified WHERE kind = 'price'
