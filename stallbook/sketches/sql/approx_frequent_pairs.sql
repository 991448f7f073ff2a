SELECT vendor_id, product_id, count(*) AS estimated_sales
FROM sales
WHERE vendor_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY vendor_id, product_id
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
