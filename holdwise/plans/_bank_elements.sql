-- uses: _payload_once
WITH ok AS (
  SELECT payload_id, book_id, captured_at, CAST(json_extract(j, '$.data') AS JSON[]) AS data
  FROM _payload_once
  WHERE source = 'bank' AND body IS NOT NULL AND json_valid(body) AND json_type(j, '$.data') = 'ARRAY'
),
el AS (
  SELECT payload_id, book_id, captured_at, unnest(data) AS e, unnest(generate_series(1, len(data))) AS position FROM ok
)
SELECT payload_id, book_id, captured_at, position,
       json_extract_string(e, '$.attributes.accountType') AS t,
       json_extract_string(e, '$.attributes.displayName') AS name,
       json_extract_string(e, '$.attributes.balance.value') AS val,
       json_extract_string(e, '$.attributes.balance.currencyCode') AS ccy
FROM el
