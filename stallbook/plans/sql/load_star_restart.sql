WITH offered AS (
    SELECT *, 1 AS load_no FROM sales
    UNION ALL BY NAME
    SELECT *, sale_time::DATE AS sale_date, 2 AS load_no FROM deliveries WHERE sale_time IS NOT NULL
), facts AS (
    SELECT *, row_number() OVER (ORDER BY load_no, transaction_id) AS sale_id
    FROM (
        SELECT * FROM offered
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY load_no, batch_no, delivery_id
        ) = 1
    )
)
SELECT sale_date, time_rows, count(sale_id) AS fact_rows, sum(amount) AS revenue,
    min(sale_id) AS min_sale_id, max(sale_id) AS max_sale_id
FROM (SELECT sale_date, count(DISTINCT sale_time) AS time_rows FROM offered GROUP BY sale_date)
LEFT JOIN facts USING (sale_date)
GROUP BY sale_date, time_rows
