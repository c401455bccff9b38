-- uses: rebalance
WITH short AS (
  SELECT r.book_id, r.asset, r.price_base, r.change_value AS shortfall, -c.change_value AS cash
  FROM rebalance r JOIN rebalance c ON c.book_id = r.book_id AND c.asset = 'Cash' AND c.change_value < 0 AND isfinite(c.change_value)
  WHERE r.asset <> 'Cash' AND r.change_value > 0 AND isfinite(r.change_value)
),
-- an asset gets money if lifting all larger shortfalls down to its own leaves some
bought AS (
  SELECT a.book_id, a.asset, a.shortfall, a.cash
  FROM short a JOIN short b ON b.book_id = a.book_id
  GROUP BY ALL HAVING sum(greatest(0, b.shortfall - a.shortfall)) < a.cash
),
level AS (
  SELECT book_id, greatest(0, (sum(shortfall) - any_value(cash)) / count(*)) AS rest FROM bought GROUP BY book_id
)
SELECT s.book_id, s.asset, s.shortfall, greatest(0, s.shortfall - l.rest) AS buy_value,
       greatest(0, s.shortfall - l.rest) / nullif(CAST(s.price_base AS DOUBLE), 0) AS buy_amount
FROM short s JOIN level l ON l.book_id = s.book_id
