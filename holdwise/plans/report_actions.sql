-- uses: rebalance
WITH r AS (
  SELECT *,
         CAST(CAST(value AS DOUBLE) / nullif(CAST(price_base AS DOUBLE), 0) AS DECIMAL(38, 10)) AS units,
         round(CAST(target * 100 AS DECIMAL(38, 10)), 0) AS target_pct,
         round(CAST(actual * 100 AS DECIMAL(38, 10)), 1) AS actual_pct,
         round(CAST(change * 100 AS DECIMAL(38, 10)), 1) AS change_pct,
         CAST(abs(change_amount) AS DECIMAL(38, 10)) AS qty
  FROM rebalance
)
SELECT book_id, asset,
       CASE WHEN units IS NULL THEN NULL
            WHEN asset = 'BTC' THEN printf('%.4f', CAST(round(round(units, 6), 4) AS DOUBLE))
            ELSE format('{:,d}', CAST(trunc(round(units, 6)) AS BIGINT)) END AS amount,
       printf('%.0f', CAST(target_pct AS DOUBLE)) || ' %' AS target_text,
       printf('%.1f', CAST(actual_pct AS DOUBLE)) || ' % ($' || format('{:,d}', CAST(trunc(value) AS BIGINT)) || ')' AS actual_text,
       printf('%.1f', CAST(change_pct AS DOUBLE)) || ' % ($' || format('{:,d}', CAST(trunc(change_value) AS BIGINT)) || ')' AS change_text,
       CASE WHEN asset = 'Cash' THEN ''
            WHEN qty IS NULL THEN NULL
            ELSE (CASE WHEN change > 0 THEN 'Buy' ELSE 'Sell' END) || ' '
                 || (CASE WHEN asset = 'BTC' THEN printf('%.4f', CAST(round(qty, 4) AS DOUBLE))
                          ELSE CAST(CAST(round(qty, 0) AS BIGINT) AS VARCHAR) END)
                 || ' ' || asset END AS action,
       CAST(row_number() OVER (PARTITION BY book_id ORDER BY abs(change) DESC NULLS LAST, asset) AS INTEGER) AS position
FROM r
