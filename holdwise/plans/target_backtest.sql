-- uses: date_spine, price_to_base, _asset_growth
WITH weight AS (
  SELECT book_id, asset, target / sum(target) OVER (PARTITION BY book_id) AS weight, sum(target) OVER (PARTITION BY book_id) AS total
  FROM target_allocation WHERE target IS NOT NULL
),
quote AS (
  SELECT currency, date, CAST(arg_max(price_base, id) AS DOUBLE) AS price, arg_max(value_currency, id) AS value_currency
  FROM price_to_base GROUP BY currency, date
),
grid AS (
  SELECT s.book_id, s.date, w.asset, w.weight FROM date_spine s JOIN weight w ON w.book_id = s.book_id
  WHERE isfinite(w.total) AND w.total > 0
),
priced AS (
  SELECT g.*, q.price, q.value_currency,
         lag(q.price) OVER asset AS last_price, lag(q.value_currency) OVER asset AS last_currency, lag(g.date) OVER asset AS last_date
  FROM grid g ASOF LEFT JOIN quote q ON g.asset = q.currency AND g.date >= q.date
  WINDOW asset AS (PARTITION BY g.book_id, g.asset ORDER BY g.date)
),
step AS (
  SELECT book_id, date,
         CASE WHEN any_value(last_date) IS NULL THEN 1
              ELSE sum(weight * CASE WHEN asset <> 'Cash' AND last_price > 0 AND last_currency = value_currency
                                     THEN price / last_price ELSE 1 END) END AS growth
  FROM priced GROUP BY book_id, date
)
SELECT s.book_id, s.date,
       product(s.growth) OVER book AS target_growth,
       product(CASE WHEN a.last_value > 0 THEN 1 + CAST(a.gain AS DOUBLE) / CAST(a.last_value AS DOUBLE) ELSE 1 END) OVER book AS actual_growth
FROM step s LEFT JOIN _asset_growth a ON a.book_id = s.book_id AND a.date = s.date
WINDOW book AS (PARTITION BY s.book_id ORDER BY s.date)
