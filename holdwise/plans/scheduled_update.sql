-- base: balance = _balance_after_ingest
-- uses: rebalance
SELECT * FROM rebalance
