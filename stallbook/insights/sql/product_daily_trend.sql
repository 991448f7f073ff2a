WITH series AS (
    SELECT product_id, sale_date, coalesce(sum(amount), 0) AS revenue
    FROM (
        SELECT product_id, unnest((SELECT list(DISTINCT sale_date) FROM sales)) AS sale_date
        FROM pos_products
    )
    LEFT JOIN sales USING (product_id, sale_date)
    GROUP BY product_id, sale_date
)
SELECT s.*,
    sum(s.revenue) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(s.revenue) OVER timeline AS revenue_to_date,
    s.revenue - earlier.revenue AS week_change
FROM series s
LEFT JOIN series earlier
    ON earlier.product_id = s.product_id AND earlier.sale_date + 7 = s.sale_date
WINDOW timeline AS (PARTITION BY s.product_id ORDER BY s.sale_date)
