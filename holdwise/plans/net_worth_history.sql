-- uses: valued_balance
SELECT book_id, date, sum(value_number) AS net_worth, count(*) AS n_accounts, bool_and(is_base) AS all_base
FROM valued_balance GROUP BY book_id, date
