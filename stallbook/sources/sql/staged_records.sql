-- Each transaction's last record in the staging files, with its number of records.
SELECT transaction_id, sale_time, vendor_id, product_id, quantity, amount, file_name,
    count(*) OVER (PARTITION BY transaction_id) AS copies
FROM parsed_lines
WHERE is_record
QUALIFY line_id = max(line_id) OVER (PARTITION BY transaction_id)
