SELECT row_number() OVER (ORDER BY batch_no)::INT AS run_no, batch_no, from_id,
    greatest(max(transaction_id), from_id) AS to_id,
    count(DISTINCT transaction_id) FILTER (transaction_id > from_id) AS row_count
FROM (
    SELECT *,
        (SELECT greatest(max(transaction_id), 0) FROM deliveries WHERE batch_no < d.batch_no)
            AS from_id
    FROM deliveries d
)
GROUP BY batch_no, from_id
