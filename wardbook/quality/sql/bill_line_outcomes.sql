SELECT
    date_trunc('month', line.created_date)::DATE AS month,
    CASE
        WHEN bill.id IS NULL THEN 'no_statement'
        WHEN line.status <> 1 THEN 'line_not_active'
        WHEN net_amount < 0 THEN 'negative_amount'
        WHEN action_id IS NULL THEN 'no_action'
        WHEN bill.status = 4 THEN 'statement_canceled'
        WHEN bill.status <> 3 THEN 'statement_not_issued'
        ELSE 'revenue'
    END AS outcome,
    count(*) AS line_count, sum(net_amount) AS net, sum(discount_amt) AS discount
FROM bill_services line
LEFT JOIN patient_statement bill ON bill.id = line.statement_id
GROUP BY ALL
