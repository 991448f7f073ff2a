WITH lags AS (
    SELECT received_at::DATE AS received_date, epoch_us(received_at) - epoch_us(sale_time) AS micros
    FROM first_deliveries
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY received_date ORDER BY micros) AS place,
        count(*) OVER (PARTITION BY received_date) AS n
    FROM lags
)
SELECT received_date, count(*) AS arrivals, count(*) FILTER (micros > 60000000) AS late_arrivals,
    max(micros) FILTER (place = (n + 1) // 2) AS median_lag_micros,
    max(micros) FILTER (place = (99 * n + 99) // 100) AS p99_lag_micros,
    max(micros) AS max_lag_micros
FROM placed
GROUP BY received_date
