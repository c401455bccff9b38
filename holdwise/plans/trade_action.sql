-- uses: rebalance
SELECT book_id, asset,
       CASE WHEN asset = 'Cash' THEN NULL WHEN change > 0 THEN 'Buy' ELSE 'Sell' END AS side,
       CASE WHEN asset = 'Cash' THEN NULL ELSE abs(change_amount) END AS quantity
FROM rebalance
