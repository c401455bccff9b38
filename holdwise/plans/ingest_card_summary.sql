-- uses: _card_result
SELECT payload_id, position, book_id, date, account, amount_number, amount_currency FROM _card_result
