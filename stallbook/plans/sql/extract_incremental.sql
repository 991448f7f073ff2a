SELECT transaction_id, nullif(sold_at, '') AS sold_at, vendor_id, product_id, quantity, amount,
    batch_no
FROM deliveries d
WHERE transaction_id
    > (SELECT greatest(max(transaction_id), 0) FROM deliveries WHERE batch_no < d.batch_no)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
