WITH winter AS (
    SELECT transaction_id, sale_time, vendor_id, product_id, quantity, amount
    FROM sales
    WHERE sale_date BETWEEN DATE '2023-12-11' AND DATE '2024-02-29'
)
SELECT 'dates' AS selection, * FROM winter
UNION ALL SELECT 'vendors', * FROM winter WHERE vendor_id IN (2, 7, 8)
UNION ALL SELECT 'both', * FROM winter WHERE vendor_id IN (2, 7, 8) AND product_id BETWEEN 1 AND 24
