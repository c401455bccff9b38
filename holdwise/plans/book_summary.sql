-- uses: total_value
WITH b AS (
  SELECT book_id, count(*) AS n_entries, count(DISTINCT account) AS n_accounts, count(DISTINCT date) AS n_dates,
         min(date) AS first_date, max(date) AS last_date
  FROM balance GROUP BY book_id
),
t AS (SELECT book_id, count(*) AS n_targets, sum(target) AS target_sum FROM target_allocation GROUP BY book_id)
SELECT b.*, coalesce(t.n_targets, 0) AS n_targets, t.target_sum, v.total
FROM b LEFT JOIN t USING (book_id) LEFT JOIN total_value v USING (book_id)
