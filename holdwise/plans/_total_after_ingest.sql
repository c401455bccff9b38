-- base: balance = _balance_after_ingest
-- uses: total_value
SELECT * FROM total_value
