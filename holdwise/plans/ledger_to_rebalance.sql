-- base: balance = _ledger_as_balance, price = _ledger_as_price
-- uses: rebalance
SELECT * FROM rebalance
