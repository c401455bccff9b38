-- uses: latest_balance
SELECT book_id, account, asset, value_number,
       lower(substr(account, 1, length('Liabilities:StateCustodians:'))) = lower('Liabilities:StateCustodians:') AS excluded
FROM latest_balance
