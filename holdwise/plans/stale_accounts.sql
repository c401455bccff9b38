WITH a AS (
  SELECT book_id, account, max(date) AS last_date,
         arg_max(amount_number, (date, id)) AS carried_amount, arg_max(amount_currency, (date, id)) AS carried_currency
  FROM balance GROUP BY book_id, account
),
b AS (SELECT book_id, max(date) AS book_last_date FROM balance GROUP BY book_id)
SELECT a.book_id, a.account, a.last_date, b.book_last_date, CAST(b.book_last_date - a.last_date AS INTEGER) AS days_stale,
       a.carried_amount, a.carried_currency
FROM a JOIN b USING (book_id) WHERE a.last_date < b.book_last_date
