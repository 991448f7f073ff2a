SELECT 'dim_vendor' AS table_name, 'Registered vendors' AS area, count(*) AS row_count
FROM pos_vendors
UNION ALL SELECT 'dim_product', 'Menu items in catalog', count(*) FROM pos_products
UNION ALL SELECT 'dim_time', 'Distinct clock times in history', count(DISTINCT sale_time) FROM sales
UNION ALL SELECT 'fact_sales', 'Individual sale lines', count(*) FROM sales
