SELECT filter_id, coalesce(sum(amount), 0) AS total_revenue,
    count(transaction_id) AS total_transactions,
    coalesce(sum(amount)::DOUBLE / count(amount), 0) AS average_ticket,
    count(DISTINCT vendor_id) AS active_vendors
FROM dashboard_filters
LEFT JOIN (
    FROM sales LEFT JOIN pos_vendors USING (vendor_id) LEFT JOIN pos_products USING (product_id)
)
    ON CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL
            THEN sale_date BETWEEN least(date_start, date_end) AND greatest(date_start, date_end)
            ELSE single_day IS NULL OR sale_date = single_day END
    AND (coalesce(len(vendor_names), 0) = 0 OR list_contains(vendor_names, vendor_name))
    AND (coalesce(len(product_names), 0) = 0 OR list_contains(product_names, product_name))
GROUP BY filter_id
