-- base: balance = _balance_as_of, price = _price_as_of
-- uses: rebalance
SELECT * FROM rebalance
