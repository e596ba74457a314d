WITH used (table_name, column_name, id, code, known) AS (
    SELECT 'patients', 'gender_id', id, gender_id, [1, 2] FROM patients
    UNION ALL
    SELECT 'patient_visits', 'dealing_type', id, dealing_type, [1, 2] FROM patient_visits
    UNION ALL
    SELECT 'patient_visits', 'status', id, status, [1, 2] FROM patient_visits
    UNION ALL
    SELECT 'admissions', 'dealing_type', id, dealing_type, [1, 2] FROM admissions
    UNION ALL
    SELECT 'admissions', 'status', id, status, [1, 2, 3, 4, 5, 6] FROM admissions
    UNION ALL
    SELECT 'beds', 'status', id, status, [1, 2] FROM beds
    UNION ALL
    SELECT 'patient_statement', 'patient_type_id', id, patient_type_id, [1, 2] FROM patient_statement
    UNION ALL
    SELECT 'patient_statement', 'status', id, status, [1, 3, 4] FROM patient_statement
    UNION ALL
    SELECT 'statement_transactions', 'payment_code', id, payment_code, [1, 2, 4] FROM statement_transactions
    UNION ALL
    SELECT 'statement_transactions', 'payment_type', id, payment_type, [1, 2, 3, 4] FROM statement_transactions
    UNION ALL
    SELECT 'appointments', 'gender_id', id, gender_id, [1, 2] FROM appointments
    UNION ALL
    SELECT 'appointments', 'status', id, status, [1, 2, 3, 4, 5, 6] FROM appointments
)
SELECT table_name, column_name, code, count(*) AS row_count, min(id) AS lowest_id
FROM used
WHERE NOT list_contains(known, code)
GROUP BY ALL
