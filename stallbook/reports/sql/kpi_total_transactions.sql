SELECT count(*) AS total_transactions FROM sales
