-- uses: _ledger_classified
SELECT book_id, account, min(date) AS open_date, arg_min(currency, (date, file, line_no)) AS currency, count(*) AS n_open_lines
FROM _ledger_classified WHERE kind = 'open' GROUP BY book_id, account
