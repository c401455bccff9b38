SELECT DISTINCT account, amount_currency,
       CASE WHEN account = 'Assets:Vanguard:Super' THEN 'VDHG'
            WHEN amount_currency IN ('AUD', 'USD') THEN 'Cash'
            ELSE amount_currency END AS asset
FROM balance
