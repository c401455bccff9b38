-- uses: rebalance
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, book_id, asset) AS INTEGER) AS position,
       book_id, asset, change, change_value
FROM rebalance WHERE change IS NOT NULL
ORDER BY abs(change) DESC, book_id, asset LIMIT 100
