SELECT line.*, coalesce(bill.issue_date, bill.created_date)::DATE AS billing_date
FROM {{ billable_lines }} line
JOIN patient_statement bill ON bill.id = line.statement_id AND bill.status <> 4
WHERE line.payer_id IS NULL
