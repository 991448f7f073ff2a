SELECT file_name, arg_min(is_header, line_id) AS has_header, count(*) AS line_count,
    count(*) FILTER (is_record) AS record_lines,
    count(*) FILTER (line = '') AS blank_lines,
    count(*) FILTER (is_header) AS header_lines,
    count(*) FILTER (NOT is_record AND NOT is_header AND line <> '') AS bad_lines,
    count(*) FILTER (is_record AND copy_no > 1) AS repeated_lines
FROM (
    SELECT *, line = 'transaction_id,timestamp,vendor_id,product_id,quantity,amount' AS is_header,
        row_number() OVER (PARTITION BY is_record, transaction_id ORDER BY line_id) AS copy_no
    FROM parsed_lines
)
GROUP BY file_name
