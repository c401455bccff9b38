-- uses: latest_balance
SELECT book_id, account, amount_currency, value_currency, value_number,
       CASE WHEN price_date IS NULL THEN 'no_price' ELSE 'not_base' END AS reason
FROM latest_balance WHERE NOT is_base
