SELECT window_start, product_id, count(*) AS total_transactions, sum(quantity)::BIGINT AS units,
    sum(amount) AS revenue
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, sale_time) AS half_hour,
        unnest([half_hour, half_hour - INTERVAL 30 MINUTES]) AS window_start
    FROM sales
    WHERE product_id IS NOT NULL
)
GROUP BY window_start, product_id
