WITH all_rows (view_name, day, amount) AS (
    SELECT 'view_revenue_lines', billing_date, net_amount FROM {{ view_revenue_lines }}
    UNION ALL SELECT 'view_visits', date_key, NULL FROM {{ view_visits }}
    UNION ALL SELECT 'view_admissions', date_key, NULL FROM {{ view_admissions }}
    UNION ALL SELECT 'view_appointments', date_key, NULL FROM {{ view_appointments }}
    UNION ALL SELECT 'view_patients', date_key, NULL FROM {{ view_patients }}
    UNION ALL SELECT 'view_collections', date_key, amount FROM {{ view_collections }}
    UNION ALL SELECT 'view_collections_one_cashier', date_key, amount FROM {{ view_collections_one_cashier }}
    UNION ALL SELECT 'view_amount_to_collect', date_key, total_to_collect FROM {{ view_amount_to_collect }}
), views (view_name, without_rows) AS (
    VALUES
        ('view_revenue_lines', 0), ('view_collections', 0), ('view_collections_one_cashier', 0),
        ('view_amount_to_collect', 0), ('view_visits', NULL), ('view_admissions', NULL), ('view_appointments', NULL),
        ('view_patients', NULL)
)
SELECT
    views.view_name, count(all_rows.view_name) AS row_count, min(day) AS first_date, max(day) AS last_date,
    count(all_rows.view_name) - count(day) AS undated_rows, coalesce(sum(amount), any_value(without_rows)) AS amount
FROM views LEFT JOIN all_rows USING (view_name)
GROUP BY views.view_name
