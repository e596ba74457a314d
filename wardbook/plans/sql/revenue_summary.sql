SELECT
    date_trunc('month', billing_date)::DATE AS month, revenue_type,
    count(*) AS line_count, sum(gross_amount) AS gross, sum(discount_amt) AS discount, sum(net_amount) AS net
FROM {{ view_revenue_lines }}
GROUP BY ALL
