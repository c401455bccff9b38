SELECT *, CASE WHEN json_valid(body) THEN body END AS j
FROM payload QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY payload_id) = 1
