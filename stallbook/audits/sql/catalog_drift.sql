WITH entries AS (
    SELECT 'product' AS catalog, product_id AS entry_id, batch_no, product_name AS name, price
    FROM product_snapshots
    UNION SELECT 'vendor', vendor_id, batch_no, vendor_name, NULL FROM vendor_snapshots
), oldest AS (
    FROM entries QUALIFY batch_no = min(batch_no) OVER (PARTITION BY catalog, entry_id)
), newest AS (
    FROM entries QUALIFY batch_no = max(batch_no) OVER (PARTITION BY catalog)
)
SELECT catalog, entry_id, if(n.batch_no IS NULL, 'removed', 'changed') AS drift,
    o.name AS stored_name, n.name AS current_name, o.price AS stored_price, n.price AS current_price
FROM oldest o LEFT JOIN newest n USING (catalog, entry_id)
WHERE n.batch_no IS NULL OR o.name IS DISTINCT FROM n.name OR o.price IS DISTINCT FROM n.price
