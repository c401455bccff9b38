-- uses: asset_rollup
SELECT t.book_id, t.asset, 'unheld_target' AS gap, t.target, CAST(NULL AS DECIMAL(38, 16)) AS value
FROM target_allocation t WHERE NOT EXISTS (SELECT 1 FROM asset_rollup a WHERE a.book_id = t.book_id AND a.asset = t.asset)
UNION ALL
SELECT a.book_id, a.asset, 'untargeted_holding', CAST(NULL AS DOUBLE), a.value
FROM asset_rollup a WHERE NOT EXISTS (SELECT 1 FROM target_allocation t WHERE a.book_id = t.book_id AND a.asset = t.asset)
