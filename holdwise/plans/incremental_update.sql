-- uses: _balance_after_ingest, valued_balance, total_value, _valued_after_ingest, _total_after_ingest
WITH added AS (
  SELECT book_id, count(*) AS n_new_entries, min(date) AS first_new_date
  FROM _balance_after_ingest WHERE id > (SELECT max(id) FROM balance) GROUP BY book_id
),
old_rows AS (SELECT book_id, count(*) AS n FROM valued_balance GROUP BY book_id),
new_rows AS (SELECT book_id, count(*) AS n FROM _valued_after_ingest GROUP BY book_id)
SELECT a.book_id, a.n_new_entries, a.first_new_date,
       coalesce(o.n, 0) AS n_valued_before, coalesce(n.n, 0) AS n_valued_after,
       b.total AS total_before, t.total AS total_after
FROM added a
LEFT JOIN old_rows o ON o.book_id = a.book_id
LEFT JOIN new_rows n ON n.book_id = a.book_id
LEFT JOIN total_value b ON b.book_id = a.book_id
LEFT JOIN _total_after_ingest t ON t.book_id = a.book_id
