WITH winners AS (FROM {{ winning_changes }} WHERE source_table = 'admissions')
FROM admissions WHERE id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT
    row_id AS id,
    (body ->> 'patient_id')::BIGINT AS patient_id,
    (body ->> 'section_id')::BIGINT AS section_id,
    (body ->> 'bed_id')::BIGINT AS bed_id,
    (body ->> 'admission_doctor')::BIGINT AS admission_doctor,
    (body ->> 'dealing_type')::INTEGER AS dealing_type,
    (body ->> 'status')::INTEGER AS status,
    (body ->> 'admission_date')::TIMESTAMP AS admission_date,
    (body ->> 'discharge_date')::TIMESTAMP AS discharge_date
FROM winners
WHERE op <> 'D'
