SELECT sale_date::VARCHAR AS period, sale_date, sum(amount) AS revenue
FROM sales
GROUP BY sale_date
ORDER BY sale_date
