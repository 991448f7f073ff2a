SELECT vendor_id, product_id, count(difference) AS checked_sales,
    count(*) FILTER (difference <> 0) AS mismatched_sales,
    coalesce(sum(difference) FILTER (difference > 0), 0) AS overcharged,
    coalesce(-sum(difference) FILTER (difference < 0), 0) AS undercharged
FROM (
    SELECT vendor_id, product_id, amount - quantity::DECIMAL(20, 0) * price AS difference
    FROM sales JOIN pos_products USING (product_id)
)
GROUP BY vendor_id, product_id
HAVING mismatched_sales > 0
