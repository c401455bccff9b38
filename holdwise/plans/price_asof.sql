-- uses: forward_fill, price_to_base
WITH quote AS (
  SELECT currency, date, arg_max(price_base, id) AS price_base,
         arg_max(value_currency, id) AS value_currency, max(id) AS price_id
  FROM price_to_base GROUP BY currency, date
)
SELECT f.book_id, f.date, f.account, q.price_id, q.date AS price_date, q.price_base, q.value_currency
FROM forward_fill f ASOF LEFT JOIN quote q ON f.amount_currency = q.currency AND f.date >= q.date
