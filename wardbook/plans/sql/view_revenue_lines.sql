WITH billed AS (
    SELECT line.*, bill.patient_type_id, coalesce(bill.issue_date, bill.created_date)::DATE AS billing_date
    FROM {{ billable_lines }} line
    JOIN patient_statement bill ON bill.id = line.statement_id AND bill.status = 3
)
SELECT
    id, statement_id, encounter_id, net_amount, discount_amt, net_amount + discount_amt AS gross_amount,
    payer_id, patient_id, staff_id, section_id, patient_type_id, billing_date,
    CASE
        WHEN payer_id > 0 THEN 'Credit'
        WHEN patient_type_id = 2 AND encounter_id IN (SELECT id FROM patient_visits WHERE dealing_type = 1)
          OR patient_type_id = 1 AND encounter_id IN (SELECT id FROM admissions WHERE dealing_type = 1)
            THEN 'Copayment'
        ELSE 'Cash'
    END AS revenue_type,
    if(patient_type_id = 1, 'IPD', 'OPD') AS patient_type_label
FROM billed
