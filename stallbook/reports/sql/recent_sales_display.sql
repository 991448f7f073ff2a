SELECT transaction_id AS "Receipt #", sale_time AS "When", vendor_name AS "Vendor",
    product_name AS "Item", quantity AS "Qty", amount AS "Line total ($)"
FROM first_deliveries JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
ORDER BY batch_no DESC, transaction_id DESC
LIMIT 20
