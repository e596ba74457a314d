WITH encounters AS (
    SELECT 2 AS kind, id, doctor_id, section_id FROM patient_visits
    UNION ALL SELECT 1, id, admission_doctor, section_id FROM admissions
)
SELECT
    line.id, line.statement_id, bill.encounter_id, bill.patient_id,
    encounters.doctor_id AS staff_id, encounters.section_id, line.net_amount,
    (line.encounter_id, line.patient_id, line.staff_id, line.section_id)
        IS DISTINCT FROM (bill.encounter_id, bill.patient_id, encounters.doctor_id, encounters.section_id) AS changed
FROM bill_services line
JOIN patient_statement bill ON bill.id = line.statement_id
LEFT JOIN encounters ON encounters.kind = bill.patient_type_id AND encounters.id = bill.encounter_id
