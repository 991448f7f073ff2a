SELECT row_number() OVER (ORDER BY transaction_id) AS sale_id, transaction_id,
    dense_rank() OVER (ORDER BY sale_time) AS time_id, sale_time,
    vendor_id, product_id, quantity, amount, vendor_name, product_name, price
FROM sales LEFT JOIN pos_vendors USING (vendor_id) LEFT JOIN pos_products USING (product_id)
