SELECT book_id, account, date, count(*) AS n_entries, max(id) AS kept_id, arg_max(amount_number, id) AS kept_amount,
       min(amount_number) AS min_amount, max(amount_number) AS max_amount,
       count(DISTINCT (amount_number, amount_currency)) AS n_distinct_amounts
FROM balance GROUP BY book_id, account, date HAVING count(*) >= 2
