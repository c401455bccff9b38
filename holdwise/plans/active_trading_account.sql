-- uses: _active_account
SELECT payload_id, book_id, captured_at, CAST(timezone('Australia/Brisbane', captured_at) AS DATE) AS date, active_ref
FROM _active_account WHERE active_ref IS NOT NULL
