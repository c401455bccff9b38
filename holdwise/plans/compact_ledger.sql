-- uses: _ledger_classified
WITH ranked AS (
  SELECT *,
         CASE kind
           WHEN 'open' THEN row_number() OVER (PARTITION BY kind, book_id, account ORDER BY date, file, line_no)
           WHEN 'balance' THEN row_number() OVER (PARTITION BY kind, book_id, account, date ORDER BY file DESC, line_no DESC)
           WHEN 'price' THEN row_number() OVER (PARTITION BY kind, account, date ORDER BY book_id DESC, file DESC, line_no DESC)
         END AS place
  FROM _ledger_classified
)
SELECT book_id, file, line_no, kind, date, text,
       row_number() OVER (PARTITION BY book_id ORDER BY date, file, line_no) AS position
FROM ranked WHERE place = 1
