WITH best_days AS (
    SELECT vendor_id, sale_date AS best_day
    FROM sales
    WHERE amount IS NOT NULL
    GROUP BY vendor_id, sale_date
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY sum(amount) DESC, sale_date) = 1
)
SELECT vendor_id, vendor_name, count(transaction_id) AS total_transactions,
    coalesce(sum(amount), 0) AS total_revenue,
    coalesce(sum(amount)::DOUBLE / count(amount), 0) AS average_ticket,
    count(DISTINCT product_id) AS products_sold, count(DISTINCT sale_date) AS trading_days,
    min(sale_time) AS first_sale, max(sale_time) AS last_sale, best_day
FROM pos_vendors LEFT JOIN sales USING (vendor_id) LEFT JOIN best_days USING (vendor_id)
GROUP BY vendor_id, vendor_name, best_day
