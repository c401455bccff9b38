-- uses: _payload_once
WITH l AS (
  SELECT payload_id, book_id, captured_at, json_extract(j, '$.linkedBanks[0]') AS bank
  FROM _payload_once
  WHERE source = 'linked' AND body IS NOT NULL AND json_valid(body) AND json_type(j, '$.linkedBanks') = 'ARRAY'
    AND json_array_length(j, '$.linkedBanks') > 0
),
a AS (
  SELECT payload_id, book_id, captured_at, CAST(json_extract(bank, '$.accounts') AS JSON[]) AS accounts
  FROM l WHERE json_type(bank, '$.accounts') = 'ARRAY'
),
el AS (
  SELECT payload_id, book_id, captured_at, unnest(accounts) AS e, unnest(generate_series(1, len(accounts))) AS position FROM a
),
f AS (
  SELECT *, json_extract_string(e, '$.nickname') AS nick, json_extract_string(e, '$.balance.available') AS avail,
         json_extract_string(e, '$.balance.currency') AS ccy FROM el
),
bad AS (
  SELECT DISTINCT payload_id FROM f
  WHERE nick IS NULL OR avail IS NULL OR ccy IS NULL OR TRY_CAST(avail AS DECIMAL(20, 8)) IS NULL
),
good AS (SELECT payload_id, book_id FROM a WHERE payload_id NOT IN (SELECT payload_id FROM bad))
SELECT f.payload_id, CAST(f.position AS INTEGER) AS position, f.book_id,
       CAST(timezone('Australia/Brisbane', f.captured_at) AS DATE) AS date, 'Assets:UBank:' || f.nick AS account,
       CAST(f.avail AS DECIMAL(20, 8)) AS amount_number, f.ccy AS amount_currency, 'linked' AS source
FROM f WHERE f.payload_id IN (SELECT payload_id FROM good)
UNION ALL
SELECT payload_id, NULL, book_id, NULL, NULL, NULL, NULL, 'linked' FROM good
