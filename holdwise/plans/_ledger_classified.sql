WITH split AS (
  SELECT *, regexp_split_to_array(b, '[ \t]+') AS f
  FROM (SELECT *, regexp_replace(regexp_replace(text, '\s+$', ''), '^[ \t]+', '') AS b FROM ledger_line)
),
checked AS (
  SELECT *,
         b = '' OR starts_with(b, ';') AS skip,
         f[2] IN ('open', 'balance', 'price') AS known,
         CASE WHEN f[2] = 'open' THEN len(f) IN (3, 4) ELSE len(f) = 5 END AS fields_ok,
         coalesce(regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[1] AS DATE) IS NOT NULL, false) AS date_ok,
         coalesce(regexp_full_match(f[4], '-?[0-9]+(\.[0-9]{0,8})?') AND TRY_CAST(f[4] AS DECIMAL(20, 8)) IS NOT NULL, false) AS amount_ok
  FROM split
)
SELECT book_id, file, line_no, text,
       CASE WHEN skip THEN 'skip'
            WHEN NOT known OR NOT fields_ok OR NOT date_ok OR (f[2] <> 'open' AND NOT amount_ok) THEN 'reject'
            ELSE f[2] END AS kind,
       CASE WHEN skip THEN NULL
            WHEN NOT known THEN 'unknown directive'
            WHEN NOT fields_ok THEN 'wrong number of fields'
            WHEN NOT date_ok THEN 'invalid date'
            WHEN f[2] <> 'open' AND NOT amount_ok THEN 'invalid amount' END AS reason,
       TRY_CAST(f[1] AS DATE) AS date, f[3] AS account, TRY_CAST(f[4] AS DECIMAL(20, 8)) AS amount_number,
       CASE WHEN f[2] = 'open' THEN f[4] ELSE f[5] END AS currency
FROM checked
