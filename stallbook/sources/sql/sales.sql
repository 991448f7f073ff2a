-- The rows of the sales log whose time is exactly a real one.
SELECT * EXCLUDE (sold_at),
    try_cast(sold_at AS TIMESTAMP) AS sale_time, sale_time::DATE AS sale_date
FROM pos_transactions
WHERE regexp_full_match(sold_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
  AND sold_at NOT LIKE '0000%'
  AND try_cast(sold_at AS TIMESTAMP) IS NOT NULL
