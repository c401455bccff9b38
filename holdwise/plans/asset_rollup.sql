-- uses: exclude_accounts, latest_balance
SELECT l.book_id, l.asset, max(l.date) AS date, sum(l.value_number) AS value, count(*) AS n_accounts,
       arg_min(l.price_base, {'p': CASE WHEN l.amount_currency = l.asset THEN 0
                                        WHEN l.amount_currency = 'AUD' THEN 1 ELSE 2 END,
                              'a': l.account}) AS price_base
FROM latest_balance l JOIN exclude_accounts e USING (book_id, account)
WHERE NOT e.excluded
GROUP BY l.book_id, l.asset
