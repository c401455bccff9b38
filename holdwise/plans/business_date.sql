-- uses: _payload_once
SELECT payload_id, captured_at, CAST(timezone('Australia/Brisbane', captured_at) AS DATE) AS date FROM _payload_once
