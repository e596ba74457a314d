WITH all_rows (view_name, day, amount) AS (
    SELECT 'view_revenue_lines', billing_date, net_amount FROM {{ view_revenue_lines }}
    UNION ALL SELECT 'view_visits', date_key, NULL FROM {{ view_visits }}
    UNION ALL SELECT 'view_admissions', date_key, NULL FROM {{ view_admissions }}
    UNION ALL SELECT 'view_appointments', date_key, NULL FROM {{ view_appointments }}
    UNION ALL SELECT 'view_patients', date_key, NULL FROM {{ view_patients }}
    UNION ALL SELECT 'view_collections', date_key, amount FROM {{ view_collections }}
    UNION ALL SELECT 'view_amount_to_collect', date_key, total_to_collect FROM {{ view_amount_to_collect }}
)
SELECT view_name, date_trunc('month', day)::DATE AS month, count(*) AS row_count, sum(amount) AS amount
FROM all_rows
GROUP BY ALL
