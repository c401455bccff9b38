-- uses: net_worth_history, price_to_base
WITH cut AS (
  SELECT s.book_id, s.date, min(b.id) AS first_later
  FROM (SELECT DISTINCT book_id, date FROM balance) s LEFT JOIN balance b ON b.book_id = s.book_id AND b.date > s.date
  GROUP BY s.book_id, s.date
),
quote AS (SELECT currency, date, arg_max(price_base, id) AS price_base FROM price_to_base GROUP BY currency, date),
state AS (
  SELECT c.book_id, c.date, b.account, arg_max({'n': b.amount_number, 'c': b.amount_currency}, (b.date, b.id)) AS held
  FROM cut c JOIN balance b ON b.book_id = c.book_id AND (c.first_later IS NULL OR b.id < c.first_later)
  GROUP BY c.book_id, c.date, b.account
),
first_seen AS (
  SELECT s.book_id, s.date, sum(CAST(s.held.n * CAST(coalesce(q.price_base, 1) AS DECIMAL(17, 8)) AS DECIMAL(38, 16))) AS net_worth
  FROM (SELECT *, held.c AS currency FROM state) s ASOF LEFT JOIN quote q ON s.currency = q.currency AND s.date >= q.date
  GROUP BY s.book_id, s.date
),
late AS (
  SELECT c.book_id, c.date, count(*) AS n_late
  FROM cut c JOIN balance b ON b.book_id = c.book_id AND b.date <= c.date AND b.id >= c.first_later
  GROUP BY c.book_id, c.date
)
SELECT n.book_id, n.date, f.net_worth AS first_net_worth, n.net_worth, n.net_worth - f.net_worth AS change, coalesce(l.n_late, 0) AS n_late
FROM net_worth_history n
LEFT JOIN first_seen f ON f.book_id = n.book_id AND f.date = n.date
LEFT JOIN late l ON l.book_id = n.book_id AND l.date = n.date
WHERE f.net_worth IS DISTINCT FROM n.net_worth
