SELECT transaction_id, nullif(sold_at, '') AS sold_at, vendor_id, product_id, quantity, amount
FROM pos_transactions
WHERE transaction_id > 0
