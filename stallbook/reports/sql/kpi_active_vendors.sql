SELECT count(DISTINCT vendor_id) AS active_vendors FROM sales
