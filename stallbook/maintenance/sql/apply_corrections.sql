WITH merged AS (
    SELECT transaction_id, sale_time, vendor_id, product_id, quantity, amount
    FROM (FROM sales UNION ALL BY NAME FROM deliveries WHERE sale_time IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY batch_no DESC NULLS LAST, delivery_id DESC
    ) = 1
)
SELECT m.*,
    CASE WHEN s.sale_time IS NULL THEN 'inserted'
         WHEN m.sale_time <> s.sale_time
           OR m.vendor_id IS DISTINCT FROM s.vendor_id
           OR m.product_id IS DISTINCT FROM s.product_id
           OR m.quantity IS DISTINCT FROM s.quantity
           OR m.amount IS DISTINCT FROM s.amount THEN 'updated'
         ELSE 'unchanged' END AS outcome,
    s.amount AS previous_amount
FROM merged m LEFT JOIN sales s USING (transaction_id)
