SELECT row_number() OVER (ORDER BY min(batch_no), sale_time) AS time_id, sale_time,
    hour(sale_time)::INT AS hour, day(sale_time)::INT AS day,
    month(sale_time)::INT AS month, year(sale_time)::INT AS year
FROM deliveries
WHERE sale_time IS NOT NULL
GROUP BY sale_time
