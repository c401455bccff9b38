-- uses: _linked_result
SELECT payload_id, position, book_id, date, account, amount_number, amount_currency FROM _linked_result WHERE position IS NOT NULL
