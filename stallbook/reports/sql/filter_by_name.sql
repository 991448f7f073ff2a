SELECT filter_id, 'vendor' AS catalog, vendor_id AS entry_id, vendor_name AS name,
    (SELECT count(*) FROM sales WHERE vendor_id = v.vendor_id) AS total_transactions
FROM dashboard_filters JOIN pos_vendors v ON list_contains(vendor_names, vendor_name)
UNION ALL
SELECT filter_id, 'product', product_id, product_name,
    (SELECT count(*) FROM sales WHERE product_id = p.product_id)
FROM dashboard_filters JOIN pos_products p ON list_contains(product_names, product_name)
