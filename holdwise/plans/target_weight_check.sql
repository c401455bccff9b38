SELECT book_id, count(*) AS n_assets, count(*) - count(target) AS n_null, sum(target) AS target_sum,
       CASE WHEN isfinite(sum(target)) AND abs(sum(target)) > 0.000000001 THEN 1 / sum(target) END AS factor
FROM target_allocation
GROUP BY book_id
HAVING sum(target) IS NULL OR NOT isfinite(sum(target)) OR abs(sum(target) - 1) > 0.000000001
