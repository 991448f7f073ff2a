WITH ranges AS (
    SELECT filter_id,
        CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL
             THEN least(date_start, date_end)
             ELSE coalesce(single_day, (SELECT min(sale_date) FROM sales), current_date)
        END AS range_start,
        CASE WHEN date_start IS NOT NULL AND date_end IS NOT NULL
             THEN greatest(date_start, date_end)
             ELSE coalesce(single_day, (SELECT max(sale_date) FROM sales), current_date)
        END AS range_end
    FROM dashboard_filters
)
SELECT filter_id, range_start, range_end, count(sale_date) AS total_transactions
FROM ranges LEFT JOIN sales ON sale_date BETWEEN range_start AND range_end
GROUP BY ALL
