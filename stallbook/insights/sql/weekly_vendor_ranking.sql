WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY revenue DESC) AS rank_no
    FROM (
        SELECT date_trunc('week', sale_date)::DATE AS week_start, vendor_id, sum(amount) AS revenue
        FROM sales JOIN pos_vendors USING (vendor_id)
        WHERE amount IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this_week.*, week_before.rank_no - this_week.rank_no AS places_gained
FROM ranked this_week
LEFT JOIN ranked week_before
    ON week_before.vendor_id = this_week.vendor_id
    AND week_before.week_start + 7 = this_week.week_start
