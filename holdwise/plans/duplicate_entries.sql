SELECT book_id, date, account, amount_number, amount_currency, count(*) AS n_copies, min(id) AS first_id, max(id) AS last_id
FROM balance GROUP BY book_id, date, account, amount_number, amount_currency HAVING count(*) >= 2
