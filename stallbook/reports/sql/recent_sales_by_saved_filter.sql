SELECT filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY transaction_id DESC)::INT AS row_no,
    transaction_id, sale_time, vendor_name, product_name, quantity, amount
FROM dashboard_filters
JOIN (FROM sales JOIN pos_vendors USING (vendor_id) JOIN pos_products USING (product_id))
    ON CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL
            THEN sale_date BETWEEN least(date_start, date_end) AND greatest(date_start, date_end)
            ELSE single_day IS NULL OR sale_date = single_day END
    AND (coalesce(len(vendor_names), 0) = 0 OR list_contains(vendor_names, vendor_name))
    AND (coalesce(len(product_names), 0) = 0 OR list_contains(product_names, product_name))
QUALIFY row_no <= 20
