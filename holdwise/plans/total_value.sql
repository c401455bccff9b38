-- uses: asset_rollup
SELECT book_id, sum(value) AS total, count(*) AS n_assets FROM asset_rollup GROUP BY book_id
