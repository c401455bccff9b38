-- uses: ledger_prices
SELECT id, date, currency, amount_number, amount_currency FROM ledger_prices
