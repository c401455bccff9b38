-- uses: net_worth_history
WITH span AS (
  SELECT book_id, date_trunc('month', min(date)) AS m0, date_trunc('month', max(date)) AS m1
  FROM net_worth_history GROUP BY book_id
),
month AS (
  SELECT book_id, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
),
month_end AS (SELECT book_id, month, CAST(last_day(month) AS DATE) AS month_end FROM month)
SELECT m.book_id, m.month, n.date AS spine_date, n.net_worth
FROM month_end m ASOF JOIN net_worth_history n ON m.book_id = n.book_id AND m.month_end >= n.date
