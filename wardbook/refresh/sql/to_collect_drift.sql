WITH changed AS (
    SELECT coalesce(issue_date, bill.created_date)::DATE AS billing_date, net_amount
    FROM {{ billable_lines }} line
    JOIN {{ merged_statements }} bill ON bill.id = line.statement_id AND bill.status <> 4
    WHERE payer_id IS NULL
), lines AS (
    SELECT billing_date, net_amount AS stored, NULL AS source
    FROM {{ owed_lines }} WHERE billing_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'
    UNION ALL
    SELECT billing_date, if(billing_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-30', net_amount, NULL), net_amount
    FROM changed
)
SELECT
    date_trunc('month', billing_date)::DATE AS month, count(stored) AS stored_rows,
    coalesce(sum(stored), 0) AS stored_amount, coalesce(sum(source), 0) AS source_amount,
    stored_amount - source_amount AS drift
FROM lines
GROUP BY month
