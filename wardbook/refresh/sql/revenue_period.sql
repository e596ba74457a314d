SELECT id, billing_date, section_id, payer_id, net_amount
FROM {{ view_revenue_lines }}
WHERE billing_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
