SELECT
    date_trunc('month', billing_date)::DATE AS month,
    greatest(date_diff('month', billing_date, created_date::DATE), 0)::INTEGER AS months_late,
    count(*) AS line_count, sum(revenue.net_amount) AS net,
    sum(net) OVER (PARTITION BY month ORDER BY months_late)
        / nullif(sum(net) OVER (PARTITION BY month), 0) AS known_share
FROM {{ view_revenue_lines }} revenue
JOIN bill_services USING (id)
GROUP BY month, months_late
