-- base: price = _price_after_update
-- uses: valued_balance
SELECT * FROM valued_balance
