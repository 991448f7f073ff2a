SELECT vendor_id, product_id, vendor_name, product_name, sum(amount) AS revenue
FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
GROUP BY ALL
