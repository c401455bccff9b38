SELECT book_id, account, min(date) AS first_balance_date FROM balance GROUP BY book_id, account
