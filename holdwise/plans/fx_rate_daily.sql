-- uses: price_to_base
WITH quote AS (
  SELECT currency, date, arg_max(price_base, id) AS price_base,
         arg_max(value_currency, id) AS value_currency
  FROM price_to_base GROUP BY currency, date
),
day AS (
  SELECT c.currency, CAST(unnest(generate_series(c.first_date, (SELECT max(date) FROM price), INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT currency, min(date) AS first_date FROM price GROUP BY currency) c
)
SELECT d.currency, d.date, q.price_base, q.value_currency, q.date AS price_date
FROM day d ASOF LEFT JOIN quote q ON d.currency = q.currency AND d.date >= q.date
