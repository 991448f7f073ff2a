SELECT product_id, product_name, hour(sale_time)::INT AS hour, count(*) AS total_transactions,
    sum(amount) AS revenue, sum(amount) FILTER (vendor_name = 'Murrowick''s Wagon') AS named_revenue
FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
WHERE sale_date BETWEEN DATE '2023-11-27' AND DATE '2024-03-17'
GROUP BY ALL
