SELECT sale_date, count(*) AS total_transactions, sum(amount) AS revenue,
    count(*) FILTER (received_at::DATE > sale_date) AS late_transactions
FROM first_deliveries
GROUP BY sale_date
