FROM (
    SELECT transaction_id,
        CASE WHEN r.sale_time IS NULL THEN
                 CASE WHEN s.transaction_id BETWEEN 1
                      AND (SELECT max(transaction_id) FROM staged_records) THEN 'not_staged' END
             WHEN s.sale_time IS NULL THEN 'not_in_source'
             WHEN r.sale_time <> s.sale_time
               OR r.vendor_id IS DISTINCT FROM s.vendor_id
               OR r.product_id IS DISTINCT FROM s.product_id
               OR r.quantity IS DISTINCT FROM s.quantity
               OR r.amount IS DISTINCT FROM s.amount THEN 'differs'
             WHEN r.copies > 1 THEN 'repeated' END AS finding,
        coalesce(r.copies, 0) AS copies, r.amount AS staged_amount, s.amount AS source_amount
    FROM staged_records r FULL JOIN sales s USING (transaction_id)
)
WHERE finding IS NOT NULL
