-- A sound load breaks no key; it only lets unknown vendors and products through.
SELECT table_name, unnest(checks || ['rows_miscounted']) AS check_name, 0::BIGINT AS violations
FROM (VALUES
    ('dim_vendor', ['vendor_id_repeated']),
    ('dim_product', ['product_id_repeated']),
    ('dim_time', ['time_id_repeated', 'sale_time_repeated', 'time_id_out_of_sequence']),
    ('fact_sales', [
        'sale_id_repeated', 'transaction_id_repeated', 'sale_id_out_of_sequence', 'time_id_unknown'
    ])
) sound(table_name, checks)
UNION ALL
SELECT 'fact_sales', 'vendor_id_unknown', count(vendor_id)
FROM sales ANTI JOIN pos_vendors USING (vendor_id)
UNION ALL
SELECT 'fact_sales', 'product_id_unknown', count(product_id)
FROM sales ANTI JOIN pos_products USING (product_id)
