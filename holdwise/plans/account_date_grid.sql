-- uses: date_spine, account_first_seen
SELECT s.book_id, s.date, f.account
FROM date_spine s JOIN account_first_seen f ON s.book_id = f.book_id AND s.date >= f.first_balance_date
