-- uses: latest_balance
SELECT book_id, account, amount_currency, date, price_date, CAST(date - price_date AS INTEGER) AS days_since_quote,
       value_number
FROM latest_balance WHERE price_date IS NOT NULL
