SELECT bill.id AS statement_id, bill.patient_id, bill.status, sum(net_amount) FILTER (payer_id IS NULL) AS patient_owed
FROM patient_statement bill
LEFT JOIN bill_services line ON line.statement_id = bill.id
GROUP BY ALL
