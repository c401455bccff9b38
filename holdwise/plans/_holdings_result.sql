-- uses: _payload_once, _active_account
WITH h AS (
  SELECT p.payload_id, p.book_id, p.captured_at, CAST(json_extract(p.j, '$') AS JSON[]) AS items
  FROM _payload_once p
  WHERE p.source = 'broker_holdings' AND p.body IS NOT NULL AND json_valid(p.body) AND json_type(p.j) = 'ARRAY'
    AND EXISTS (SELECT 1 FROM _active_account a WHERE a.active_ref IS NOT NULL AND a.book_id = p.book_id
                AND a.captured_at = p.captured_at AND a.active_ref = p.portfolio_ref)
),
el AS (
  SELECT payload_id, book_id, captured_at, unnest(items) AS e, unnest(generate_series(1, len(items))) AS position FROM h
),
f AS (
  SELECT *, json_type(e) AS jt, json_extract_string(e, '$.Code') AS code, json_extract_string(e, '$.TotalUnits') AS units FROM el
),
bad AS (
  SELECT DISTINCT payload_id FROM f
  WHERE jt <> 'OBJECT' OR code IS NULL OR units IS NULL OR TRY_CAST(units AS DECIMAL(20, 8)) IS NULL
),
good AS (SELECT payload_id, book_id FROM h WHERE payload_id NOT IN (SELECT payload_id FROM bad))
SELECT f.payload_id, CAST(f.position AS INTEGER) AS position, f.book_id,
       CAST(timezone('Australia/Brisbane', f.captured_at) AS DATE) AS date,
       'Assets:SelfWealth:' || CASE f.code WHEN 'CASH' THEN 'AUD' WHEN 'US CASH' THEN 'USD' ELSE f.code END AS account,
       CAST(f.units AS DECIMAL(20, 8)) AS amount_number,
       CASE f.code WHEN 'CASH' THEN 'AUD' WHEN 'US CASH' THEN 'USD' ELSE f.code END AS amount_currency,
       'broker_holdings' AS source
FROM f WHERE f.payload_id IN (SELECT payload_id FROM good)
UNION ALL
SELECT payload_id, NULL, book_id, NULL, NULL, NULL, NULL, 'broker_holdings' FROM good
