-- uses: _payload_once
WITH pf AS (
  SELECT payload_id, book_id, captured_at, CAST(json_extract(j, '$.data.portfolios') AS JSON[]) AS ps
  FROM _payload_once
  WHERE source = 'broker_portfolios' AND body IS NOT NULL AND json_valid(body)
    AND json_type(j, '$.data.portfolios') = 'ARRAY'
)
SELECT payload_id, book_id, captured_at,
       json_extract_string(list_filter(ps, lambda x: json_extract_string(x, '$.tradingStatusId') IS NOT NULL
               AND coalesce(TRY_CAST(json_extract_string(x, '$.tradingStatusId') AS DOUBLE) <> 0, true))[1],
           '$.portfolioId') AS active_ref
FROM pf
