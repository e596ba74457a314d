WITH receipts AS {{ receipts }}, owed_lines AS {{ owed_lines }},
totals AS (
    SELECT
        id AS statement_id,
        (SELECT coalesce(sum(net_amount), 0) FROM owed_lines line WHERE line.statement_id = bill.id) AS owed,
        (SELECT coalesce(sum(signed_amount), 0) FROM receipts WHERE patient_statement_id = bill.id) AS collected
    FROM patient_statement bill
    WHERE id IN (SELECT statement_id FROM owed_lines UNION SELECT patient_statement_id FROM receipts)
), progress AS (
    SELECT *, sum(signed_amount) OVER (PARTITION BY patient_statement_id ORDER BY date_key) AS so_far FROM receipts
)
SELECT
    *,
    CASE
        WHEN collected = owed THEN 'settled' WHEN collected > owed THEN 'overpaid'
        WHEN collected <= 0 THEN 'unpaid' ELSE 'partly_paid'
    END AS state,
    (SELECT min(date_key) FROM progress WHERE patient_statement_id = statement_id AND so_far >= owed AND owed > 0)
        AS covered_date
FROM totals
