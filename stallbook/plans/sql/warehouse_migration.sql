WITH usable_times AS (
    SELECT time_id, min(try_cast(sold_at AS TIMESTAMP)) AS sale_time
    FROM stored_dim_time
    WHERE regexp_full_match(sold_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND sold_at NOT LIKE '0000%' AND time_id IS NOT NULL
    GROUP BY time_id
    HAVING count(DISTINCT try_cast(sold_at AS TIMESTAMP)) = 1
), keyed AS (
    SELECT * FROM (SELECT DISTINCT * FROM stored_fact_sales WHERE sale_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY sale_id) = 1
), kept AS (
    SELECT * EXCLUDE (time_id), true AS migrated
    FROM keyed JOIN usable_times USING (time_id)
    WHERE transaction_id IS NOT NULL
    QUALIFY sale_id = min(sale_id) OVER (PARTITION BY transaction_id)
), added AS (
    SELECT *, false AS migrated,
        (SELECT greatest(max(sale_id), 0) FROM stored_fact_sales)
            + row_number() OVER (ORDER BY transaction_id) AS sale_id
    FROM sales ANTI JOIN kept USING (transaction_id)
), times AS (
    SELECT sale_time, min(time_id) AS time_id FROM usable_times GROUP BY sale_time
    UNION ALL
    SELECT sale_time,
        (SELECT greatest(max(time_id), 0) FROM stored_dim_time)
            + row_number() OVER (ORDER BY sale_time)
    FROM (SELECT sale_time FROM sales EXCEPT SELECT sale_time FROM usable_times)
)
SELECT sale_id, transaction_id, time_id, sale_time, vendor_id, product_id, quantity, amount, migrated
FROM (FROM kept UNION ALL BY NAME FROM added) JOIN times USING (sale_time)
