SELECT *,
    total_transactions / sum(total_transactions) OVER (PARTITION BY vendor_id) AS share_of_sales,
    row_number() OVER (PARTITION BY vendor_id ORDER BY total_transactions DESC, weekday, hour) = 1
        AS is_peak
FROM (
    SELECT vendor_id, isodow(sale_time)::INT AS weekday, hour(sale_time)::INT AS hour,
        count(*) AS total_transactions, sum(amount) AS revenue
    FROM sales JOIN pos_vendors USING (vendor_id)
    GROUP BY ALL
)
