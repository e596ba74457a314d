WITH postings AS (
    SELECT 'bill_services' AS source_table, id, created_date, net_amount AS amount,
        [statement_id, action_id, payer_id] AS kind
    FROM bill_services WHERE status = 1
    UNION ALL
    SELECT 'statement_transactions', id, created_date, amount, [patient_statement_id, payment_code, payment_type]
    FROM statement_transactions WHERE status = 1
)
SELECT source_table, id, lag(id) OVER alike AS previous_id, amount
FROM postings
WINDOW alike AS (PARTITION BY source_table, kind, amount ORDER BY created_date, id)
QUALIFY created_date <= lag(created_date) OVER alike + INTERVAL 5 MINUTE
