-- uses: asset_rollup, total_value
SELECT a.book_id, a.asset, a.date, a.price_base, a.value, t.target, t.rank, v.total,
       t.target * CAST(v.total AS DOUBLE) AS target_value,
       CAST(a.value AS DOUBLE) / nullif(CAST(v.total AS DOUBLE), 0) AS actual,
       t.target - CAST(a.value AS DOUBLE) / nullif(CAST(v.total AS DOUBLE), 0) AS change,
       t.target * CAST(v.total AS DOUBLE) - CAST(a.value AS DOUBLE) AS change_value,
       (t.target * CAST(v.total AS DOUBLE) - CAST(a.value AS DOUBLE)) / nullif(CAST(a.price_base AS DOUBLE), 0) AS change_amount
FROM asset_rollup a
JOIN target_allocation t ON a.book_id = t.book_id AND a.asset = t.asset
JOIN total_value v ON a.book_id = v.book_id
