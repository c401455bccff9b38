-- base: balance = _balance_after_ingest
-- uses: valued_balance
SELECT * FROM valued_balance
