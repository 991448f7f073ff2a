WITH pairs AS (
    SELECT vendor_id, product_id, product_name, sum(amount) AS revenue,
        sum(sum(amount)) OVER (PARTITION BY vendor_id) AS takings
    FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
    WHERE amount IS NOT NULL
    GROUP BY vendor_id, product_id, product_name
)
SELECT vendor_id,
    row_number() OVER (PARTITION BY vendor_id ORDER BY revenue DESC, product_id)::INT AS rank_no,
    product_id, product_name, revenue,
    CASE WHEN takings > 0 THEN revenue::DOUBLE / takings::DOUBLE END AS revenue_share
FROM pairs
QUALIFY rank_no <= 3
