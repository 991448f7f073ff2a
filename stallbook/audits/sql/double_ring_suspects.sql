SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id,
    epoch_us(sale_time) - epoch_us(lag(sale_time) OVER alike) AS gap_micros,
    vendor_id, product_id, amount
FROM sales
WHERE vendor_id IS NOT NULL AND product_id IS NOT NULL
WINDOW alike AS (
    PARTITION BY vendor_id, product_id, quantity, amount ORDER BY sale_time, transaction_id
)
QUALIFY gap_micros <= 2000000
