WITH entries AS (
    SELECT 'product' AS catalog, product_id AS entry_id, batch_no, product_name AS name, price
    FROM product_snapshots
    UNION SELECT 'vendor', vendor_id, batch_no, vendor_name, NULL FROM vendor_snapshots
), loads AS (
    SELECT catalog, batch_no, row_number() OVER w AS load_no, lead(batch_no) OVER w AS next_batch
    FROM (SELECT DISTINCT catalog, batch_no FROM entries)
    WINDOW w AS (PARTITION BY catalog ORDER BY batch_no)
), runs AS (
    SELECT *,
        load_no - row_number() OVER (PARTITION BY catalog, entry_id, name, price ORDER BY load_no)
            AS run
    FROM entries JOIN loads USING (catalog, batch_no)
)
SELECT catalog, entry_id, min(batch_no) AS from_batch,
    last(next_batch ORDER BY batch_no) AS to_batch, name, price
FROM runs
GROUP BY catalog, entry_id, name, price, run
