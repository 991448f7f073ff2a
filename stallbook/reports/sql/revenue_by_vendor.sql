SELECT vendor_id, vendor_name, sum(amount) AS revenue,
    row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, vendor_id) AS rank_no
FROM sales JOIN pos_vendors USING (vendor_id)
GROUP BY vendor_id, vendor_name
