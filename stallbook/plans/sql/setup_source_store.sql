SELECT catalog, entry_id, name, price
FROM (
    SELECT 'product' AS catalog, product_id AS entry_id, product_name AS name, price, batch_no
    FROM product_snapshots
    UNION ALL SELECT 'product', product_id, product_name, price, NULL FROM pos_products
    UNION ALL SELECT 'vendor', vendor_id, vendor_name, NULL, batch_no FROM vendor_snapshots
    UNION ALL SELECT 'vendor', vendor_id, vendor_name, NULL, NULL FROM pos_vendors
)
QUALIFY row_number() OVER (PARTITION BY catalog, entry_id ORDER BY batch_no NULLS FIRST) = 1
