-- uses: valued_balance, _valued_after_prices, total_value, _total_after_prices
WITH changed AS (
  SELECT n.book_id, count(*) AS n_changed, min(n.date) AS first_changed_date
  FROM _valued_after_prices n JOIN valued_balance o ON o.book_id = n.book_id AND o.account = n.account AND o.date = n.date
  WHERE (n.price_base, n.value_number, n.value_currency, n.asset, n.price_date, n.is_base)
        IS DISTINCT FROM (o.price_base, o.value_number, o.value_currency, o.asset, o.price_date, o.is_base)
  GROUP BY n.book_id
)
SELECT c.book_id, c.n_changed, c.first_changed_date, b.total AS total_before, a.total AS total_after
FROM changed c LEFT JOIN total_value b ON b.book_id = c.book_id LEFT JOIN _total_after_prices a ON a.book_id = c.book_id
