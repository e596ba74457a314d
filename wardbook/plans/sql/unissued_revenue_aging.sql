WITH unissued AS (
    SELECT *, DATE '2024-03-10' - created_date::DATE AS days FROM patient_statement WHERE status NOT IN (3, 4)
)
SELECT
    if(bill.patient_type_id = 1, 'IPD', 'OPD') AS patient_type_label,
    coalesce(MAP {1: 'ongoing', 3: 'ended', 4: 'canceled'}[expected.status], 'unknown') AS encounter_state,
    CASE
        WHEN days <= 30 THEN '0 - 30' WHEN days <= 60 THEN '31 - 60' WHEN days <= 90 THEN '61 - 90' ELSE 'over 90'
    END AS days_open,
    count(DISTINCT bill.id) AS statements,
    sum(net_amount) AS net
FROM unissued bill
JOIN {{ billable_lines }} line ON line.statement_id = bill.id
LEFT JOIN {{ derived_statements }} expected
    ON expected.patient_type_id = bill.patient_type_id AND expected.encounter_id = bill.encounter_id
GROUP BY ALL
