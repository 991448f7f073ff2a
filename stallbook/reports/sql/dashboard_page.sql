WITH kept AS (
    FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
)
SELECT 'kpi' AS panel, 'total_revenue' AS item, coalesce(sum(amount), 0)::DOUBLE AS value FROM kept
UNION ALL SELECT 'kpi', 'total_transactions', count(*) FROM kept
UNION ALL SELECT 'kpi', 'average_ticket', coalesce(sum(amount)::DOUBLE / count(amount), 0) FROM kept
UNION ALL SELECT 'kpi', 'active_vendors', count(DISTINCT vendor_id) FROM kept
UNION ALL SELECT 'day', sale_date::VARCHAR, sum(amount) FROM kept GROUP BY ALL
UNION ALL SELECT 'vendor', vendor_id::VARCHAR, sum(amount) FROM kept GROUP BY ALL
UNION ALL SELECT 'product', product_id::VARCHAR, sum(amount) FROM kept GROUP BY ALL
UNION ALL SELECT 'pair', vendor_id || '/' || product_id, sum(amount) FROM kept GROUP BY ALL
UNION ALL (
    SELECT 'recent', transaction_id::VARCHAR AS item, amount
    FROM kept
    ORDER BY transaction_id DESC
    LIMIT 20
)
UNION ALL SELECT 'rows', 'dim_vendor', count(*) FROM pos_vendors
UNION ALL SELECT 'rows', 'dim_product', count(*) FROM pos_products
UNION ALL SELECT 'rows', 'dim_time', count(DISTINCT sale_time) FROM sales
UNION ALL SELECT 'rows', 'fact_sales', count(*) FROM sales
