-- uses: net_worth_history
SELECT n.book_id, n.date, n.net_worth, p.date AS prev_date, p.net_worth AS prev_net_worth,
       n.net_worth - p.net_worth AS change
FROM net_worth_history n
LEFT JOIN LATERAL (SELECT max(date) AS d FROM net_worth_history x WHERE x.book_id = n.book_id AND x.date < n.date) m ON true
LEFT JOIN net_worth_history p ON p.book_id = n.book_id AND p.date = m.d
