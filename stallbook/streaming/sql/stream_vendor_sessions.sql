WITH instants AS (
    SELECT vendor_id, sale_time, count(*) AS sales, sum(amount) AS amount,
        sale_time > lag(sale_time) OVER timeline + INTERVAL 60 MINUTES AS after_pause
    FROM sales
    WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id, sale_time
    WINDOW timeline AS (PARTITION BY vendor_id ORDER BY sale_time)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY vendor_id ORDER BY sale_time) AS session_no
    FROM instants
)
SELECT vendor_id, min(sale_time) AS session_start, max(sale_time) AS session_end,
    sum(sales)::BIGINT AS total_transactions, sum(amount) AS revenue
FROM numbered
GROUP BY vendor_id, session_no
