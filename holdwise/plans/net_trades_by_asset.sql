-- uses: trade_action, rebalance
SELECT a.asset, a.side, count(*) AS n_books, sum(a.quantity) AS total_quantity, sum(abs(r.change_value)) AS total_change_value
FROM trade_action a JOIN rebalance r USING (book_id, asset)
WHERE a.side IS NOT NULL GROUP BY a.asset, a.side
