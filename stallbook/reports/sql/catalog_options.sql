SELECT *, row_number() OVER (PARTITION BY catalog ORDER BY name NULLS FIRST, entry_id) AS row_no
FROM (
    SELECT 'vendor' AS catalog, vendor_id AS entry_id, vendor_name AS name FROM pos_vendors
    UNION ALL SELECT 'product', product_id, product_name FROM pos_products
)
