SELECT *, row_number() OVER richest_first AS rank_no,
    sum(revenue) OVER richest_first AS cumulative_revenue,
    cumulative_revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share
FROM (
    SELECT vendor_id, product_id, sum(amount) AS revenue
    FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
    GROUP BY vendor_id, product_id
    HAVING revenue > 0
)
WINDOW richest_first AS (ORDER BY revenue DESC, vendor_id, product_id)
