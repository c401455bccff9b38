-- uses: price_to_base
SELECT p.currency, count(*) AS n_quotes, count(DISTINCT p.date) AS n_quote_days, min(p.date) AS first_date,
       max(p.date) AS last_date, count(*) - count(DISTINCT p.date) AS n_same_day_extra,
       (SELECT arg_max(c.value_currency, (c.date, c.id)) FROM price_to_base c WHERE c.currency = p.currency) AS latest_value_currency
FROM price p GROUP BY p.currency
