WITH named AS (
    SELECT transaction_id, sale_date, amount, v.vendor_id, vendor_name, p.product_id, product_name
    FROM sales s
    LEFT JOIN pos_vendors v ON v.vendor_id = s.vendor_id
    LEFT JOIN pos_products p ON p.product_id = s.product_id
), items AS (
    SELECT filter_id, transaction_id, amount,
        unnest(['total', 'day', 'vendor', 'product', 'pair']) AS panel,
        unnest(['all', sale_date::TEXT, vendor_id::TEXT, product_id::TEXT,
                vendor_id || '/' || product_id]) AS item
    FROM dashboard_filters
    LEFT JOIN named
        ON CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL
            THEN sale_date BETWEEN least(date_start, date_end) AND greatest(date_start, date_end)
            ELSE single_day IS NULL OR sale_date = single_day END
        AND (coalesce(len(vendor_names), 0) = 0 OR list_contains(vendor_names, vendor_name))
        AND (coalesce(len(product_names), 0) = 0 OR list_contains(product_names, product_name))
)
SELECT filter_id, panel, item, count(transaction_id) AS total_transactions,
    coalesce(sum(amount), if(panel = 'total', 0, NULL)) AS revenue
FROM items
WHERE item IS NOT NULL
GROUP BY filter_id, panel, item
