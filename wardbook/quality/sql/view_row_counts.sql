WITH issued_lines AS (
    FROM {{ billable_lines }} WHERE statement_id IN (SELECT id FROM patient_statement WHERE status = 3)
), owed_lines AS (
    FROM {{ billable_lines }}
    WHERE payer_id IS NULL AND statement_id IN (SELECT id FROM patient_statement WHERE status <> 4)
), counts (view_name, source_rows, eligible_rows, view_rows) AS (
    SELECT 'view_visits', (SELECT count(*) FROM patient_visits),
        (SELECT count(*) FROM patient_visits), (SELECT count(*) FROM {{ view_visits }})
    UNION ALL SELECT 'view_admissions', (SELECT count(*) FROM admissions),
        (SELECT count(*) FROM admissions), (SELECT count(*) FROM {{ view_admissions }})
    UNION ALL SELECT 'view_appointments', (SELECT count(*) FROM appointments),
        (SELECT count(*) FROM appointments), (SELECT count(*) FROM {{ view_appointments }})
    UNION ALL SELECT 'view_patients', (SELECT count(*) FROM patients),
        (SELECT count(*) FROM patients), (SELECT count(*) FROM {{ view_patients }})
    UNION ALL SELECT 'view_revenue_lines', (SELECT count(*) FROM bill_services),
        (SELECT count(*) FROM issued_lines), (SELECT count(*) FROM {{ view_revenue_lines }})
    UNION ALL SELECT 'view_amount_to_collect', (SELECT count(*) FROM bill_services),
        (SELECT count(*) FROM owed_lines), (SELECT count(*) FROM {{ view_amount_to_collect }})
    UNION ALL SELECT 'view_collections', (SELECT count(*) FROM statement_transactions),
        (SELECT count(*) FROM {{ receipts }}), (SELECT count(*) FROM {{ view_collections }})
    UNION ALL SELECT 'collections_plain_join', (SELECT count(*) FROM statement_transactions),
        (SELECT count(*) FROM {{ receipts }}), (SELECT count(*) FROM {{ receipts_joined_plainly }})
)
SELECT *, view_rows - eligible_rows AS difference FROM counts
