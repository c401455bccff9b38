-- uses: rebalance
SELECT book_id, asset, change,
       CAST(row_number() OVER (PARTITION BY book_id ORDER BY change DESC NULLS LAST, asset) AS INTEGER) AS position,
       coalesce(change > 0, false) AS underweight,
       CASE WHEN change IS NULL THEN NULL
            ELSE CAST(round(CAST(change * 100 AS DECIMAL(38, 10)), 1) + CAST(0 AS DECIMAL(38, 1)) AS VARCHAR) || ' %'
       END AS label
FROM rebalance
