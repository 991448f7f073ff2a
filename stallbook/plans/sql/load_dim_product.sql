SELECT product_id, product_name, price
FROM product_snapshots
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_no) = 1
