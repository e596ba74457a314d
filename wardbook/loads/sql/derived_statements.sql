WITH derived AS (
    SELECT
        id, patient_id, 2 AS patient_type_id, id AS encounter_id, if(status = 2, 3, 1) AS due_status,
        visit_date AS ended, NULL::TIMESTAMP AS discharge_date, visit_date AS created_date
    FROM patient_visits
    UNION ALL
    SELECT
        id + (SELECT greatest(max(id), 10000) FROM patient_visits), patient_id, 1, id,
        coalesce(MAP {5: 3, 6: 4}[status], 1), discharge_date, discharge_date, admission_date
    FROM admissions
)
SELECT
    id, patient_id, patient_type_id, encounter_id, due_status AS status, if(due_status = 3, ended, NULL) AS issue_date,
    discharge_date, created_date, created_date IS NOT NULL AS loadable
FROM derived
