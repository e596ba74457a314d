SELECT
    date_trunc('month', coalesce(issue_date, bill.created_date))::DATE AS month,
    sum(if(bill.status = 3, net_amount, 0)) AS net_revenue,
    sum(if(bill.status = 3 AND payer_id > 0, net_amount, 0)) AS insurer_part,
    sum(if(bill.status = 3 AND payer_id <= 0, net_amount, 0)) AS odd_payer_part,
    sum(if(bill.status <> 3 AND payer_id IS NULL, net_amount, 0)) AS not_yet_issued,
    net_revenue - insurer_part - odd_payer_part + not_yet_issued AS to_collect
FROM {{ billable_lines }} line
JOIN patient_statement bill ON bill.id = line.statement_id AND bill.status <> 4
GROUP BY month
