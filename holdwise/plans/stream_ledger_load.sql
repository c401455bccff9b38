-- uses: ledger_balances
SELECT book_id, file, line_no, date, account, amount_number, amount_currency FROM ledger_balances
