-- uses: asset_rollup
SELECT asset, count(*) FILTER (WHERE value <> 0) AS n_books, sum(value) AS total_value, max(value) AS max_value
FROM asset_rollup GROUP BY asset
