-- uses: _ledger_classified
WITH sides AS (
  SELECT book_id, date, account, amount_number, amount_currency, 1 AS b,
         CASE WHEN account = '' OR amount_currency = '' OR regexp_matches(account || amount_currency, '\s')
              THEN 0 ELSE 1 END AS l
  FROM balance
  UNION ALL
  SELECT book_id, date, account, amount_number, currency, 0, 1 FROM _ledger_classified WHERE kind = 'balance'
)
SELECT book_id, date, account, amount_number, amount_currency,
       CAST(sum(b) AS BIGINT) AS n_balance, CAST(sum(l) AS BIGINT) AS n_ledger,
       CASE WHEN sum(b) > sum(l) THEN 'ledger' ELSE 'balance' END AS missing_from
FROM sides GROUP BY ALL HAVING sum(b) <> sum(l)
