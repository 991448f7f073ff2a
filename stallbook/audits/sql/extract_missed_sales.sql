FROM (
    SELECT transaction_id, batch_no, received_at, amount,
        (SELECT greatest(max(transaction_id), 0) FROM deliveries WHERE batch_no < d.batch_no)
            AS mark
    FROM deliveries d
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no, delivery_id) = 1
)
WHERE transaction_id <= mark
