WITH keys (reference, row_count, filled, orphans) AS (
    SELECT 'patient_visits.patient_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT patient_id AS key FROM patient_visits) LEFT JOIN patients ON id = key
    UNION ALL SELECT 'patient_visits.doctor_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT doctor_id AS key FROM patient_visits) LEFT JOIN staff ON id = key
    UNION ALL SELECT 'admissions.patient_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT patient_id AS key FROM admissions) LEFT JOIN patients ON id = key
    UNION ALL SELECT 'admissions.bed_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT bed_id AS key FROM admissions) LEFT JOIN beds ON id = key
    UNION ALL SELECT 'appointments.patient_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT patient_id AS key FROM appointments) LEFT JOIN patients ON id = key
    UNION ALL SELECT 'patient_statement.patient_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT patient_id AS key FROM patient_statement) LEFT JOIN patients ON id = key
    UNION ALL SELECT 'bill_services.patient_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT patient_id AS key FROM bill_services) LEFT JOIN patients ON id = key
    UNION ALL SELECT 'bill_services.statement_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT statement_id AS key FROM bill_services) LEFT JOIN patient_statement ON id = key
    UNION ALL SELECT 'bill_services.staff_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT staff_id AS key FROM bill_services) LEFT JOIN staff ON id = key
    UNION ALL SELECT 'statement_transactions.patient_statement_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT patient_statement_id AS key FROM statement_transactions) LEFT JOIN patient_statement ON id = key
    UNION ALL SELECT 'statement_transactions.cashier_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT cashier_id AS key FROM statement_transactions) LEFT JOIN cashier_funds ON id = key
    UNION ALL SELECT 'cashier_funds.receipt_id', count(*), count(key), list(key) FILTER (id IS NULL)
    FROM (SELECT receipt_id AS key FROM cashier_funds) LEFT JOIN statement_transactions ON id = key
)
SELECT
    reference, row_count, row_count - filled AS null_rows, coalesce(list_count(orphans), 0) AS orphan_rows,
    coalesce(list_unique(orphans), 0)::BIGINT AS orphan_values, list_min(orphans) AS lowest_orphan
FROM keys
