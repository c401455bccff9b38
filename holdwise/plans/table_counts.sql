-- uses: valued_balance, latest_balance, rebalance
SELECT 'valued_balance' AS table_name, count(*) AS n_rows FROM valued_balance
UNION ALL SELECT 'latest_balance', count(*) FROM latest_balance
UNION ALL SELECT 'rebalance', count(*) FROM rebalance
