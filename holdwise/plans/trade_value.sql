-- uses: rebalance
SELECT book_id, asset,
       CASE WHEN asset = 'BTC' THEN round(change_amount, 5) ELSE round(change_amount, 0) END AS rounded_quantity,
       abs(CASE WHEN asset = 'BTC' THEN round(change_amount, 5) ELSE round(change_amount, 0) END
           * CAST(price_base AS DOUBLE)) AS trade_value
FROM rebalance WHERE asset <> 'Cash'
