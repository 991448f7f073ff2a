SELECT 'Registered vendors' AS "Area", count(*) AS "Rows" FROM pos_vendors
UNION ALL SELECT 'Menu items in catalog', count(*) FROM pos_products
UNION ALL SELECT 'Distinct clock times in history', count(DISTINCT sale_time) FROM sales
UNION ALL SELECT 'Individual sale lines', count(*) FROM sales
