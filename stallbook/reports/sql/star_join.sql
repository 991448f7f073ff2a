SELECT transaction_id, sale_time, hour(sale_time)::INT AS hour, day(sale_time)::INT AS day,
    month(sale_time)::INT AS month, year(sale_time)::INT AS year,
    vendor_id, vendor_name, product_id, product_name, quantity, amount
FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
