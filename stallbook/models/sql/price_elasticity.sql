WITH priced AS (
    SELECT product_id, quantity, (price::DECIMAL(30, 2) * 100)::HUGEINT AS listed,
        ((amount::DECIMAL(30, 2) * 200)::HUGEINT + quantity) // (2 * quantity::HUGEINT) AS unit
    FROM sales JOIN pos_products USING (product_id)
    WHERE quantity > 0 AND amount > 0 AND price > 0
)
SELECT product_id, count(*) AS observations, count(DISTINCT unit) AS price_points,
    round(regr_slope(ln(quantity), ln(unit / 100)), 6) + 0 AS elasticity
FROM priced
WHERE 2 * unit >= listed AND unit <= 2 * listed
GROUP BY product_id
HAVING price_points >= 2
