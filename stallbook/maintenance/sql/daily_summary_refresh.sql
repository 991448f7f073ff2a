SELECT sale_date, vendor_id, count(*) AS total_transactions, sum(quantity)::BIGINT AS units,
    sum(amount) AS revenue, max(batch_no) AS last_batch_no
FROM first_deliveries
GROUP BY sale_date, vendor_id
