WITH kept AS (
    FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id)
), places AS (
    SELECT product_id, row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, product_id) AS place
    FROM kept
    GROUP BY product_id
)
SELECT vendor_id, vendor_name,
    sum(amount) FILTER (place = 1) AS top_1,
    sum(amount) FILTER (place = 2) AS top_2,
    sum(amount) FILTER (place = 3) AS top_3,
    sum(amount) FILTER (place = 4) AS top_4,
    sum(amount) FILTER (place = 5) AS top_5,
    sum(amount) FILTER (place > 5) AS other_products
FROM kept JOIN places USING (product_id)
GROUP BY vendor_id, vendor_name
