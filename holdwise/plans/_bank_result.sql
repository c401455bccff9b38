-- uses: _payload_once, _bank_elements
WITH bad AS (
  SELECT DISTINCT payload_id FROM _bank_elements
  WHERE t IS NULL OR (t = 'TRANSACTIONAL' AND (name IS NULL OR val IS NULL OR ccy IS NULL OR TRY_CAST(val AS DECIMAL(20, 8)) IS NULL))
),
good AS (
  SELECT payload_id, book_id FROM _payload_once
  WHERE source = 'bank' AND body IS NOT NULL AND json_valid(body) AND json_type(j, '$.data') = 'ARRAY'
    AND payload_id NOT IN (SELECT payload_id FROM bad)
)
SELECT e.payload_id, CAST(e.position AS INTEGER) AS position, e.book_id,
       CAST(timezone('Australia/Brisbane', e.captured_at) AS DATE) AS date,
       'Assets:Up:' || e.name AS account, CAST(e.val AS DECIMAL(20, 8)) AS amount_number, e.ccy AS amount_currency,
       'bank' AS source
FROM _bank_elements e WHERE e.t = 'TRANSACTIONAL' AND e.payload_id IN (SELECT payload_id FROM good)
UNION ALL
SELECT payload_id, NULL, book_id, NULL, NULL, NULL, NULL, 'bank' FROM good
