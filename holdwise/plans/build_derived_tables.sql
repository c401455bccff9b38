-- uses: rebalance
SELECT * FROM rebalance
