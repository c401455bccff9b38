-- uses: asset_history
SELECT h.book_id, h.date, h.asset, h.rank, h.value,
       CAST(coalesce((SELECT sum(o.value) FROM asset_history o
                      WHERE o.book_id = h.book_id AND o.date = h.date AND (o.value >= 0) = (h.value >= 0)
                        AND o.rank < h.rank), 0) AS DECIMAL(38, 0)) AS stack_start,
       CAST(coalesce((SELECT sum(o.value) FROM asset_history o
                      WHERE o.book_id = h.book_id AND o.date = h.date AND (o.value >= 0) = (h.value >= 0)
                        AND o.rank < h.rank), 0) + h.value AS DECIMAL(38, 0)) AS stack_end
FROM asset_history h
