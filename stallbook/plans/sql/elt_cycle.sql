WITH loads AS (
    SELECT DISTINCT batch_no FROM deliveries
), cycles AS (
    SELECT row_number() OVER (ORDER BY batch_no) AS cycle_no, batch_no, batch_no AS first_batch
    FROM (FROM loads UNION ALL (FROM loads ORDER BY batch_no DESC LIMIT 1))
), marks AS (
    SELECT *,
        (SELECT greatest(max(transaction_id), 0) FROM deliveries WHERE batch_no <= c.batch_no)
            AS to_id
    FROM cycles c
)
SELECT cycle_no::INT AS cycle_no, batch_no, from_id, to_id,
    (SELECT count(DISTINCT transaction_id) FROM deliveries
     WHERE batch_no BETWEEN c.first_batch AND c.batch_no AND transaction_id > c.from_id)
        AS extracted_rows,
    (SELECT count(*) FROM deliveries
     WHERE batch_no BETWEEN c.first_batch AND c.batch_no AND sale_time IS NULL) AS rejected_rows,
    (SELECT count(DISTINCT vendor_id) FROM vendor_snapshots JOIN cycles USING (batch_no)
     WHERE cycles.cycle_no <= c.cycle_no) AS vendor_rows,
    (SELECT count(DISTINCT product_id) FROM product_snapshots JOIN cycles USING (batch_no)
     WHERE cycles.cycle_no <= c.cycle_no) AS product_rows,
    (SELECT count(DISTINCT sale_time) FROM deliveries WHERE batch_no <= c.batch_no) AS time_rows,
    (SELECT count(*) FROM first_deliveries WHERE batch_no <= c.batch_no) AS fact_rows,
    coalesce((SELECT sum(amount) FROM first_deliveries WHERE batch_no <= c.batch_no), 0)
        AS total_revenue
FROM (SELECT *, lag(to_id, 1, 0) OVER (ORDER BY cycle_no) AS from_id FROM marks) c
