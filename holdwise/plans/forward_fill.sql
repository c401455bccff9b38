-- uses: account_date_grid
WITH daily AS (
  SELECT book_id, account, date, arg_max(amount_number, id) AS amount_number,
         arg_max(amount_currency, id) AS amount_currency, max(id) AS entry_id
  FROM balance GROUP BY book_id, account, date
)
SELECT g.book_id, g.date, g.account, d.amount_number, d.amount_currency, d.entry_id
FROM account_date_grid g ASOF LEFT JOIN daily d
  ON g.book_id = d.book_id AND g.account = d.account AND g.date >= d.date
