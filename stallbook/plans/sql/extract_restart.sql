WITH firsts AS (
    SELECT *, batch_no = min(batch_no) OVER () AS in_first_run
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no, delivery_id) = 1
), marked AS (
    SELECT *,
        CASE WHEN in_first_run THEN 0
             ELSE (SELECT greatest(max(transaction_id), 0) FROM firsts WHERE in_first_run)
        END AS from_id
    FROM firsts
)
SELECT transaction_id, nullif(sold_at, '') AS sold_at, vendor_id, product_id, quantity, amount,
    from_id
FROM marked
WHERE transaction_id > from_id
