-- uses: _ledger_classified, ledger_accounts
SELECT l.book_id, l.account, a.open_date, a.currency, count(*) AS n_balances,
       count(*) FILTER (a.open_date IS NULL OR l.date < a.open_date) AS n_unopened,
       count(*) FILTER (a.currency <> l.currency) AS n_wrong_currency,
       min(l.date) FILTER (a.open_date IS NULL OR l.date < a.open_date OR a.currency <> l.currency) AS first_bad_date
FROM _ledger_classified l LEFT JOIN ledger_accounts a USING (book_id, account)
WHERE l.kind = 'balance'
GROUP BY ALL
HAVING first_bad_date IS NOT NULL
