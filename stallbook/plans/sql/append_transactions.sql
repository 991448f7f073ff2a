SELECT
    (SELECT greatest(max(transaction_id), 0) FROM pos_transactions) + row_number() OVER (
        ORDER BY rung_at NULLS FIRST, vendor_id NULLS FIRST, product_id NULLS FIRST,
            quantity NULLS FIRST
    ) AS transaction_id,
    replace(strftime(rung_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS sold_at,
    vendor_id, product_id, quantity,
    try_cast(quantity::DECIMAL(20, 0) * price AS DECIMAL(18, 2)) AS amount
FROM till_lines LEFT JOIN pos_products USING (product_id)
