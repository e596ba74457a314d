SELECT
    payer_id, if(payer_id IS NULL, 'Self-pay', title) AS payer_name,
    count(*) AS line_count, sum(gross_amount) AS gross, sum(discount_amt) AS discount, sum(net_amount) AS net,
    count(DISTINCT patient_id) AS patients, discount / nullif(gross, 0) AS discount_rate
FROM {{ view_revenue_lines }}
LEFT JOIN codes ON codes.id = payer_id AND group_code = 'PAYER'
GROUP BY payer_id, title
