WITH billed AS (
    SELECT
        patient_type_id, encounter_id, patient_id, status,
        count(*) OVER encounter AS found, count(*) FILTER (status <> 4) OVER encounter AS live
    FROM patient_statement
    WINDOW encounter AS (PARTITION BY patient_type_id, encounter_id)
    QUALIFY row_number() OVER (encounter ORDER BY status = 4, id DESC) = 1
)
SELECT
    patient_type_id, encounter_id, coalesce(found, 0) AS statements, coalesce(live, 0) AS live_statements,
    CASE
        WHEN expected.id IS NULL THEN 'no_encounter'
        WHEN found IS NULL THEN 'unbilled'
        WHEN live > 1 THEN 'billed_twice'
        WHEN billed.patient_id <> expected.patient_id THEN 'wrong_patient'
        WHEN billed.status <> expected.status THEN 'wrong_status'
    END AS finding
FROM {{ derived_statements }} expected
FULL JOIN billed USING (patient_type_id, encounter_id)
WHERE finding IS NOT NULL
