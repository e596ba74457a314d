WITH winners AS (FROM {{ winning_changes }} WHERE source_table = 'appointments')
FROM appointments WHERE id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT
    row_id AS id,
    (body ->> 'patient_id')::BIGINT AS patient_id,
    (body ->> 'resource_id')::BIGINT AS resource_id,
    (body ->> 'gender_id')::INTEGER AS gender_id,
    (body ->> 'status')::INTEGER AS status,
    (body ->> 'appointment_date')::TIMESTAMP AS appointment_date
FROM winners
WHERE op <> 'D'
