SELECT book_id, asset, target, rank,
       count(*) OVER (PARTITION BY book_id) AS n_assets,
       sum(target) OVER (PARTITION BY book_id) AS target_sum
FROM target_allocation
