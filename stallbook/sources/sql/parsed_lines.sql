-- Every staging line with its typed fields, and whether it is a record.
SELECT line_id, file_name, line,
    try_cast(f[1] AS BIGINT) AS transaction_id,
    try_cast(f[2] AS TIMESTAMP) AS sale_time,
    try_cast(f[3] AS BIGINT) AS vendor_id,
    try_cast(f[4] AS BIGINT) AS product_id,
    try_cast(f[5] AS BIGINT) AS quantity,
    try_cast(f[6] AS DECIMAL(18, 2)) AS amount,
    len(f) = 6
        AND regexp_full_match(f[1], '-?\d+') AND transaction_id IS NOT NULL
        AND regexp_full_match(f[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND f[2] NOT LIKE '0000%' AND sale_time IS NOT NULL
        AND (f[3] = '' OR regexp_full_match(f[3], '-?\d+') AND vendor_id IS NOT NULL)
        AND (f[4] = '' OR regexp_full_match(f[4], '-?\d+') AND product_id IS NOT NULL)
        AND (f[5] = '' OR regexp_full_match(f[5], '-?\d+') AND quantity IS NOT NULL)
        AND (f[6] = '' OR regexp_full_match(f[6], '-?\d+(\.\d\d?)?') AND amount IS NOT NULL)
        AS is_record
FROM (
    SELECT *, regexp_replace(raw_line, '\r\z', '') AS line, string_split(line, ',') AS f
    FROM staging_lines
)
