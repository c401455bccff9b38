-- uses: _bank_result, _holdings_result, _card_result, _linked_result
SELECT payload_id, position, book_id, source, date, account, amount_number, amount_currency
FROM (SELECT * FROM _bank_result UNION ALL SELECT * FROM _holdings_result
      UNION ALL SELECT * FROM _card_result UNION ALL SELECT * FROM _linked_result)
WHERE position IS NOT NULL
