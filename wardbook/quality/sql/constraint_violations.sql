WITH required (table_name, id, cells) AS (
    SELECT 'codes', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT id, is_active FROM codes)
    UNION ALL SELECT 'staff', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT id FROM staff)
    UNION ALL SELECT 'patients', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT id, created_date FROM patients)
    UNION ALL SELECT 'patient_visits', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT id, patient_id FROM patient_visits)
    UNION ALL SELECT 'beds', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT id, room_id, status FROM beds)
    UNION ALL SELECT 'admissions', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT id, patient_id FROM admissions)
    UNION ALL SELECT 'patient_statement', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT * EXCLUDE (issue_date, discharge_date) FROM patient_statement)
    UNION ALL SELECT 'bill_services', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT * EXCLUDE (staff_id, section_id, action_id, payer_id) FROM bill_services)
    UNION ALL SELECT 'statement_transactions', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT * FROM statement_transactions)
    UNION ALL SELECT 'cashier_funds', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT * EXCLUDE (receipt_id) FROM cashier_funds)
    UNION ALL SELECT 'appointments', id, [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT * EXCLUDE (patient_id, gender_id) FROM appointments)
)
SELECT
    table_name, row_count, count(id) - count(DISTINCT id) AS repeated_ids,
    count(*) FILTER (list_count(cells) < len(cells)) AS incomplete_rows
FROM (UNPIVOT {{ table_counts }} ON COLUMNS(*) INTO NAME table_name VALUE row_count)
LEFT JOIN required USING (table_name)
GROUP BY table_name, row_count
