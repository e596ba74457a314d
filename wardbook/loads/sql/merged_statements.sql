WITH winners AS (FROM {{ winning_changes }} WHERE source_table = 'patient_statement')
SELECT *, NULL::BIGINT AS last_change_id FROM patient_statement WHERE id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT
    row_id AS id,
    (body ->> 'patient_id')::BIGINT AS patient_id,
    (body ->> 'patient_type_id')::INTEGER AS patient_type_id,
    (body ->> 'encounter_id')::BIGINT AS encounter_id,
    (body ->> 'status')::INTEGER AS status,
    (body ->> 'issue_date')::TIMESTAMP AS issue_date,
    (body ->> 'discharge_date')::TIMESTAMP AS discharge_date,
    (body ->> 'created_date')::TIMESTAMP AS created_date,
    change_id AS last_change_id
FROM winners
WHERE op <> 'D'
