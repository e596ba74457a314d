WITH tables (namespace, table_name) AS (
    VALUES
        ('his_core', 'codes'),
        ('his_core', 'staff'),
        ('his_core', 'patients'),
        ('his_core', 'patient_visits'),
        ('his_admission', 'beds'),
        ('his_admission', 'admissions'),
        ('his_billing', 'patient_statement'),
        ('his_billing', 'bill_services'),
        ('his_billing', 'statement_transactions'),
        ('his_billing', 'cashier_funds'),
        ('appointment', 'appointments')
), all_rows (table_name, id, cells) AS (
    SELECT 'codes', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM codes
    UNION ALL SELECT 'staff', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM staff
    UNION ALL SELECT 'patients', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM patients
    UNION ALL SELECT 'patient_visits', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM patient_visits
    UNION ALL SELECT 'beds', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM beds
    UNION ALL SELECT 'admissions', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM admissions
    UNION ALL SELECT 'patient_statement', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM patient_statement
    UNION ALL SELECT 'bill_services', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM bill_services
    UNION ALL SELECT 'statement_transactions', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM statement_transactions
    UNION ALL SELECT 'cashier_funds', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM cashier_funds
    UNION ALL SELECT 'appointments', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM appointments
)
SELECT
    namespace, table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values
FROM tables LEFT JOIN all_rows USING (table_name)
GROUP BY ALL
