WITH counts AS (
    SELECT greatest(count(*), 1) AS all_rows,
        count(*) FILTER (transaction_id <= 0) AS id_not_positive,
        count(*) FILTER (sold_at IS NULL) AS time_null,
        count(sold_at) - (SELECT count(*) FROM sales) AS time_invalid,
        count(*) FILTER (vendor_id IS NULL) AS vendor_null,
        count(*) FILTER (product_id IS NULL) AS product_null,
        count(vendor_id) FILTER (vendor_id NOT IN (SELECT vendor_id FROM pos_vendors))
            AS vendor_unknown,
        count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM pos_products))
            AS product_unknown,
        count(*) FILTER (quantity IS NULL) AS quantity_null,
        count(*) FILTER (amount IS NULL) AS amount_null,
        count(*) FILTER (quantity < 1 OR quantity > 5) AS quantity_out_of_range,
        count(*) FILTER (amount < 0) AS amount_negative
    FROM pos_transactions
)
SELECT check_name, failed_rows, failed_rows / all_rows AS failed_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE all_rows) INTO NAME check_name VALUE failed_rows)
