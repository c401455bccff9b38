-- uses: ingest_payloads
SELECT book_id, id, date, account, amount_number, amount_currency FROM balance
UNION ALL
SELECT book_id, (SELECT max(id) FROM balance) + row_number() OVER (ORDER BY payload_id, position) AS id,
       date, account, amount_number, amount_currency
FROM ingest_payloads
