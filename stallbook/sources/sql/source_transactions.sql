SELECT transaction_id, sale_time, sale_date, t.vendor_id, t.product_id, t.quantity, t.amount,
    sale_time IS NOT NULL AS is_valid
FROM pos_transactions t LEFT JOIN sales USING (transaction_id)
