WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY vendor_id, sale_date) AS menu, product_id AS id
    FROM sales JOIN pos_products USING (product_id)
    WHERE vendor_id IS NOT NULL
), pairs AS (
    SELECT menu, x.id AS a, y.id AS b
    FROM items x JOIN items y USING (menu)
    WHERE x.id < y.id
    QUALIFY count(*) OVER (PARTITION BY x.id, y.id) * 1000 >= (SELECT max(menu) FROM items)
), held AS (
    SELECT a, b, NULL AS c FROM pairs
    UNION ALL
    SELECT a, p.b, q.b FROM pairs p JOIN pairs q USING (menu, a) WHERE p.b < q.b
)
SELECT concat_ws(',', a, b, c) AS product_ids, if(c IS NULL, 2, 3) AS set_size, count(*) AS menus,
    count(*) / (SELECT max(menu) FROM items) AS support
FROM held
GROUP BY a, b, c
HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT max(menu) FROM items)
