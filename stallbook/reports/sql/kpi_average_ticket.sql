SELECT coalesce(sum(amount)::DOUBLE / count(amount), 0) AS average_ticket FROM sales
