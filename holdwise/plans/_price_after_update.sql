-- uses: ledger_prices
SELECT id, date, currency, amount_number, amount_currency FROM price
UNION ALL
SELECT (SELECT max(id) FROM price) + row_number() OVER (ORDER BY min(l.id)) AS id,
       l.date, l.currency, l.amount_number, l.amount_currency
FROM ledger_prices l
WHERE NOT EXISTS (SELECT 1 FROM price p WHERE p.date = l.date AND p.currency = l.currency
                  AND p.amount_currency = l.amount_currency AND p.amount_number = l.amount_number)
GROUP BY l.date, l.currency, l.amount_number, l.amount_currency
