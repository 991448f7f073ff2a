SELECT sale_date, coalesce(sum(amount), 0) AS total_revenue, count(*) AS total_transactions,
    coalesce(sum(amount)::DOUBLE / count(amount), 0) AS average_ticket,
    count(DISTINCT vendor_id) AS active_vendors
FROM sales
GROUP BY sale_date
