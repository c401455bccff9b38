-- uses: _payload_once, _bank_result, _holdings_result, _card_result, _linked_result, _active_account
WITH ok AS (
  SELECT payload_id, count(position) AS n FROM (
    SELECT * FROM _bank_result UNION ALL SELECT * FROM _holdings_result
    UNION ALL SELECT * FROM _card_result UNION ALL SELECT * FROM _linked_result) GROUP BY payload_id
  UNION ALL SELECT payload_id, 0 FROM _active_account WHERE active_ref IS NOT NULL
)
SELECT p.payload_id, p.book_id, p.source, p.captured_at,
       CASE WHEN ok.payload_id IS NULL THEN 'failed' ELSE 'ok' END AS status,
       coalesce(ok.n, 0) AS n_balances
FROM _payload_once p LEFT JOIN ok USING (payload_id)
