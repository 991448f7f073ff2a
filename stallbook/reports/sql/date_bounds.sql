SELECT min(sale_date) AS dmin, max(sale_date) AS dmax FROM sales
