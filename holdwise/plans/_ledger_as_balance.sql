-- uses: ledger_balances
SELECT book_id, id, date, account, amount_number, amount_currency FROM ledger_balances
