-- base: price = _price_after_update
-- uses: total_value
SELECT * FROM total_value
