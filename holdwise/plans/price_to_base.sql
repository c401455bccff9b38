WITH rate AS (
  SELECT currency, date, arg_max(amount_number, id) AS rate_number,
         arg_max(amount_currency, id) AS rate_currency, max(id) AS rate_id
  FROM price GROUP BY currency, date
)
SELECT p.id, p.date, p.currency,
       CASE WHEN r.rate_id IS NULL THEN p.amount_number
            ELSE CAST(round(CAST(p.amount_number AS DECIMAL(20, 8)) * r.rate_number, 8) AS DECIMAL(17, 8))
       END AS price_base,
       coalesce(r.rate_currency, p.amount_currency) AS value_currency,
       r.rate_id
FROM price p ASOF LEFT JOIN rate r ON p.amount_currency = r.currency AND p.date >= r.date
