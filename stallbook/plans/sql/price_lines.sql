SELECT l.*, try_cast(quantity::DECIMAL(20, 0) * price AS DECIMAL(18, 2)) AS amount
FROM till_lines l LEFT JOIN pos_products USING (product_id)
