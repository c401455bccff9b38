-- uses: valued_balance
SELECT v.book_id, v.date, v.asset, CAST(round(sum(v.value_number), 0) AS DECIMAL(38, 0)) AS value, t.rank
FROM valued_balance v JOIN target_allocation t ON v.book_id = t.book_id AND v.asset = t.asset
WHERE lower(substr(v.account, 1, length('Liabilities:StateCustodians:'))) <> lower('Liabilities:StateCustodians:')
GROUP BY v.book_id, v.date, v.asset, t.rank
