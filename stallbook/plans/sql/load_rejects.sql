SELECT delivery_id, batch_no, transaction_id, sold_at,
    CASE WHEN coalesce(sold_at, '') = '' THEN 'missing'
         WHEN regexp_full_match(sold_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
         THEN 'impossible'
         ELSE 'malformed' END AS reason,
    transaction_id IN (SELECT transaction_id FROM first_deliveries) AS recovered
FROM deliveries
WHERE sale_time IS NULL
