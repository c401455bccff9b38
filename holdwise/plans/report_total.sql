-- uses: rebalance
SELECT DISTINCT book_id, '$' || format('{:,d}', CAST(trunc(total) AS BIGINT)) AS total_text FROM rebalance
