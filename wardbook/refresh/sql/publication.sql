WITH change_feed AS (SELECT feed.* FROM change_feed feed, run WHERE extract_date <= today),
patient_statement AS {{ merged_statements }},
bill_services AS {{ merged_bill_lines }},
admissions AS {{ merged_admissions }},
appointments AS {{ merged_appointments }},
figures (view_name, row_count, total) AS (
    SELECT 'view_revenue_lines', count(*), sum(net_amount) FROM {{ view_revenue_lines }}
    UNION ALL SELECT 'view_amount_to_collect', count(*), sum(total_to_collect) FROM {{ view_amount_to_collect }}
    UNION ALL SELECT 'view_collections', count(*), sum(amount) FROM {{ view_collections }}
    UNION ALL SELECT 'view_admissions', count(*), sum(length_of_stay)::BIGINT FROM {{ stays_on_day }}
    UNION ALL SELECT 'view_patients', count(*), sum(age)::BIGINT FROM {{ view_patients }}
    UNION ALL SELECT 'view_visits', count(*), count(DISTINCT patient_id) FROM {{ view_visits }}
    UNION ALL
    SELECT 'view_appointments', count(*), count(*) FILTER (appointment_status = 'No Show') FROM {{ bookings_on_day }}
)
SELECT today, view_name, row_count, coalesce(total, 0)::DECIMAL(22, 2) AS total FROM figures, run
