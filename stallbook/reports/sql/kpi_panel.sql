WITH figures AS (
    SELECT coalesce(sum(amount), 0) AS total_revenue, count(*) AS total_transactions,
        coalesce(sum(amount)::DOUBLE / count(amount), 0) AS average_ticket,
        count(DISTINCT vendor_id) AS active_vendors,
        greatest(count(amount), 1) AS n,
        (abs(total_revenue) * 100)::HUGEINT AS cents,
        -- Rounded half to even: an odd quotient tips an exact half upwards.
        cents // n + (2 * (cents % n) + (cents // n) % 2 > n)::INT AS ticket
    FROM sales
)
SELECT total_revenue, total_transactions, average_ticket, active_vendors,
    format('${}{:,}.{:02d}', if(total_revenue < 0, '-', ''),
        (cents // 100)::BIGINT, (cents % 100)::INT) AS revenue_text,
    format('{:,}', total_transactions) AS transactions_text,
    format('${}{:,}.{:02d}', if(total_revenue < 0 AND ticket > 0, '-', ''),
        (ticket // 100)::BIGINT, (ticket % 100)::INT) AS ticket_text,
    format('{:,}', active_vendors) AS vendors_text
FROM figures
