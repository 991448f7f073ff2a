WITH tickets AS (
    SELECT transaction_id, product_id, amount,
        row_number() OVER (PARTITION BY product_id ORDER BY amount) AS place,
        count(*) OVER (PARTITION BY product_id) AS n
    FROM sales
    WHERE product_id IS NOT NULL AND amount IS NOT NULL
), quartiles AS (
    SELECT product_id, max(amount) FILTER (place = (n + 3) // 4) AS q1,
        max(amount) FILTER (place = (3 * n + 3) // 4) AS q3,
        3 * (q3::DECIMAL(38, 2) - q1) AS reach
    FROM tickets
    GROUP BY product_id
)
SELECT transaction_id, product_id, amount, q1, q3, if(amount < q1, 'low', 'high') AS side
FROM tickets JOIN quartiles USING (product_id)
WHERE amount < q1 - reach OR amount > q3 + reach
