SELECT
    grouping(billing_year, section_id, payer_id, patient_type_label)::INTEGER AS rolled_up,
    billing_year, section_id, payer_id, patient_type_label,
    count(*) AS line_count, sum(gross_amount) AS gross, sum(discount_amt) AS discount, sum(net_amount) AS net,
    count(DISTINCT statement_id) AS statements
FROM (SELECT *, year(billing_date)::INTEGER AS billing_year FROM {{ view_revenue_lines }})
GROUP BY CUBE (billing_year, section_id, payer_id, patient_type_label)
HAVING count(*) > 0
