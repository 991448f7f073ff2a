SELECT catalog, entry_id, count(*) AS total_transactions, sum(amount) AS revenue,
    min(sale_time) AS first_sale, max(sale_time) AS last_sale
FROM (
    SELECT 'vendor' AS catalog, vendor_id AS entry_id, amount, sale_time
    FROM sales ANTI JOIN pos_vendors USING (vendor_id)
    UNION ALL
    SELECT 'product', product_id, amount, sale_time
    FROM sales ANTI JOIN pos_products USING (product_id)
)
GROUP BY catalog, entry_id
