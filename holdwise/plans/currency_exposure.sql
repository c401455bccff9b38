-- uses: latest_balance
SELECT book_id, value_currency, sum(value_number) AS value, count(*) AS n_accounts, value_currency = 'AUD' AS is_base
FROM latest_balance GROUP BY book_id, value_currency
