-- The sales log is the first load; it has no batch number, and nulls sort first here.
WITH offered AS (
    SELECT * FROM sales
    UNION ALL BY NAME
    SELECT * FROM deliveries WHERE sale_time IS NOT NULL
), times AS (
    SELECT sale_time, row_number() OVER (ORDER BY batch_no NULLS FIRST, sale_time) AS time_id
    FROM (
        SELECT * FROM offered
        QUALIFY row_number() OVER (PARTITION BY sale_time ORDER BY batch_no NULLS FIRST) = 1
    )
), facts AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY batch_no NULLS FIRST, delivery_id
    ) = 1
)
SELECT row_number() OVER (ORDER BY batch_no NULLS FIRST, transaction_id) AS sale_id,
    transaction_id, time_id, sale_time, vendor_id, product_id, quantity, amount
FROM facts JOIN times USING (sale_time)
