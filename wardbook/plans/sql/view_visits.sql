SELECT
    id, patient_id, section_id, doctor_id, dealing_type, status, visit_date::DATE AS date_key,
    coalesce((SELECT MAP {1: 'Male', 2: 'Female'}[gender_id] FROM patients WHERE id = visit.patient_id), '-') AS gender
FROM patient_visits visit
