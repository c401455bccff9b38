-- uses: valued_balance, date_spine
WITH spine AS (
  SELECT book_id, date, lag(date) OVER (PARTITION BY book_id ORDER BY date) AS prev_date FROM date_spine
),
compared AS (
  SELECT v.book_id, v.date, v.asset, s.prev_date, v.amount_number, v.price_base, v.value_number,
         p.amount_number AS old_amount, p.price_base AS old_price, p.value_number AS old_value,
         CASE WHEN p.account IS NULL THEN 'new'
              WHEN p.amount_currency = v.amount_currency AND p.value_currency = v.value_currency THEN 'same'
              ELSE 'changed' END AS state
  FROM valued_balance v
  JOIN spine s ON s.book_id = v.book_id AND s.date = v.date AND s.prev_date IS NOT NULL
  LEFT JOIN valued_balance p ON p.book_id = v.book_id AND p.account = v.account AND p.date = s.prev_date
)
SELECT book_id, date, asset, prev_date,
       sum(CASE WHEN state = 'same' THEN CAST(old_amount * (price_base - old_price) AS DECIMAL(38, 16)) ELSE 0 END) AS market_change,
       sum(CASE WHEN state = 'new' THEN value_number
                WHEN state = 'same' THEN CAST((amount_number - old_amount) * price_base AS DECIMAL(38, 16)) ELSE 0 END) AS flow_change,
       sum(CASE WHEN state = 'changed' THEN value_number - old_value ELSE 0 END) AS other_change
FROM compared GROUP BY book_id, date, asset, prev_date
