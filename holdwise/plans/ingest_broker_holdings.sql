-- uses: _holdings_result
SELECT payload_id, position, book_id, date, account, amount_number, amount_currency FROM _holdings_result WHERE position IS NOT NULL
