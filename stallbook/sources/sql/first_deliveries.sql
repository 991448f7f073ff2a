-- Each transaction's first valid row in the feed.
SELECT *, sale_time::DATE AS sale_date
FROM deliveries
WHERE sale_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no, delivery_id) = 1
