-- uses: forward_fill, price_asof
SELECT f.book_id, f.date, f.account, f.amount_number, f.amount_currency,
       coalesce(p.price_base, CAST(1 AS DECIMAL(17, 8))) AS price_base,
       CAST(f.amount_number * coalesce(p.price_base, CAST(1 AS DECIMAL(17, 8))) AS DECIMAL(38, 16)) AS value_number,
       coalesce(p.value_currency, f.amount_currency) AS value_currency,
       CASE WHEN f.account = 'Assets:Vanguard:Super' THEN 'VDHG'
            WHEN f.amount_currency IN ('AUD', 'USD') THEN 'Cash'
            ELSE f.amount_currency END AS asset,
       p.price_date,
       coalesce(p.value_currency, f.amount_currency) = 'AUD' AS is_base
FROM forward_fill f JOIN price_asof p USING (book_id, date, account)
