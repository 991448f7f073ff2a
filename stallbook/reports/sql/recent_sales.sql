SELECT row_number() OVER (ORDER BY batch_no DESC, transaction_id DESC)::INT AS row_no,
    transaction_id, sale_time, vendor_name, product_name, quantity, amount
FROM first_deliveries JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
QUALIFY row_no <= 20
