SELECT sale_date,
    row_number() OVER (PARTITION BY sale_date ORDER BY sum(amount) DESC, vendor_id)::INT AS rank_no,
    vendor_id, vendor_name, sum(amount) AS revenue
FROM sales JOIN pos_vendors USING (vendor_id)
WHERE amount IS NOT NULL
GROUP BY sale_date, vendor_id, vendor_name
QUALIFY rank_no <= 10
