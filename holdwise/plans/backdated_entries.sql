SELECT e.book_id, e.id, e.account, e.date, max(f.date) AS newest_prior_date, count(*) AS n_overtaken
FROM balance e JOIN balance f
  ON e.book_id = f.book_id AND e.account = f.account AND f.date > e.date AND f.id < e.id
GROUP BY e.book_id, e.id, e.account, e.date
