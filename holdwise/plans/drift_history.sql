-- uses: valued_balance
WITH kept AS (
  SELECT * FROM valued_balance
  WHERE lower(substr(account, 1, length('Liabilities:StateCustodians:'))) <> lower('Liabilities:StateCustodians:')
),
day_total AS (SELECT book_id, date, sum(value_number) AS day_total FROM kept GROUP BY book_id, date),
asset_value AS (SELECT book_id, date, asset, sum(value_number) AS value FROM kept GROUP BY book_id, date, asset)
SELECT a.book_id, a.date, a.asset, a.value, d.day_total, t.target,
       CAST(a.value AS DOUBLE) / nullif(CAST(d.day_total AS DOUBLE), 0) AS actual,
       t.target - CAST(a.value AS DOUBLE) / nullif(CAST(d.day_total AS DOUBLE), 0) AS change
FROM asset_value a
JOIN day_total d ON a.book_id = d.book_id AND a.date = d.date
JOIN target_allocation t ON a.book_id = t.book_id AND a.asset = t.asset
