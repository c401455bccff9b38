-- uses: valued_balance, date_spine
WITH held AS (SELECT * FROM valued_balance WHERE starts_with(account, 'Assets:')),
spine AS (SELECT book_id, date, lag(date) OVER (PARTITION BY book_id ORDER BY date) AS prev_date FROM date_spine),
day AS (
  SELECT s.book_id, s.date, coalesce(sum(h.value_number), 0) AS value,
         coalesce(sum(CASE WHEN p.amount_currency = h.amount_currency AND p.value_currency = h.value_currency
                           THEN CAST(p.amount_number * (h.price_base - p.price_base) AS DECIMAL(38, 16)) END), 0) AS gain
  FROM spine s
  LEFT JOIN held h ON h.book_id = s.book_id AND h.date = s.date
  LEFT JOIN held p ON p.book_id = h.book_id AND p.account = h.account AND p.date = s.prev_date
  WHERE s.book_id IN (SELECT book_id FROM held)
  GROUP BY s.book_id, s.date
)
SELECT *, lag(value) OVER (PARTITION BY book_id ORDER BY date) AS last_value FROM day
