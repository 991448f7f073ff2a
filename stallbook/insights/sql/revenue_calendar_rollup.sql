SELECT
    CASE WHEN h IS NOT NULL THEN 'hour' WHEN d IS NOT NULL THEN 'day'
         WHEN m IS NOT NULL THEN 'month' WHEN y IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
    coalesce(h, d, m, y, 'all') AS period, count(*) AS total_transactions,
    coalesce(sum(amount), 0) AS total_revenue,
    coalesce(sum(amount)::DOUBLE / count(amount), 0) AS average_ticket,
    count(DISTINCT vendor_id) AS active_vendors
FROM (
    SELECT *, strftime(sale_time, '%Y-%m-%dT%H') AS h, h[:10] AS d, h[:7] AS m, h[:4] AS y
    FROM sales
)
GROUP BY ROLLUP (y, m, d, h)
