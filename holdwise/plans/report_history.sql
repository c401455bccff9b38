-- uses: asset_history
SELECT * FROM (
  SELECT book_id, date, asset, value, rank,
         CAST(row_number() OVER (PARTITION BY book_id ORDER BY date DESC, rank ASC, asset) AS INTEGER) AS position
  FROM asset_history
) WHERE position <= 1000
