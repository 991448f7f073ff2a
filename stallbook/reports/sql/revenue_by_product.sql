SELECT product_id, product_name, sum(amount) AS revenue,
    row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, product_id) AS rank_no
FROM sales JOIN pos_products USING (product_id)
GROUP BY product_id, product_name
