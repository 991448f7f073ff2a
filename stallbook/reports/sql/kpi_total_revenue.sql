SELECT coalesce(sum(amount), 0) AS total_revenue FROM sales
