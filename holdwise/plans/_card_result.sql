-- uses: _payload_once
WITH c AS (
  SELECT payload_id, book_id, captured_at, json_extract(j, '$.Accounts[0]') AS first
  FROM _payload_once
  WHERE source = 'card' AND body IS NOT NULL AND json_valid(body) AND json_type(j, '$.Accounts') = 'ARRAY'
    AND json_array_length(j, '$.Accounts') > 0
),
f AS (
  SELECT *, json_extract_string(first, '$.AccountNickName') AS nick, json_extract_string(first, '$.AccountCurrentBalance') AS bal FROM c
),
good AS (
  SELECT * FROM f WHERE json_type(first) = 'OBJECT' AND nick IS NOT NULL AND bal IS NOT NULL AND TRY_CAST(bal AS DECIMAL(20, 8)) IS NOT NULL
)
SELECT payload_id, 1 AS position, book_id, CAST(timezone('Australia/Brisbane', captured_at) AS DATE) AS date,
       'Liabilities:Bankwest:' || array_to_string(list_transform(regexp_extract_all(nick, '(\p{L}+|[^\p{L}\s]+)'),
                                                  lambda t: upper(t[1]) || lower(t[2:])), '') AS account,
       CAST(bal AS DECIMAL(20, 8)) AS amount_number, 'AUD' AS amount_currency, 'card' AS source
FROM good
