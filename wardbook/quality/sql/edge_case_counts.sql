WITH admitted AS {{ view_admissions }}, revenue AS {{ view_revenue_lines }},
stayed AS (FROM admitted WHERE status IS DISTINCT FROM 6),
cases (edge_case, source_rows, view_rows, view_total) AS (
    SELECT 'canceled_admission', count(*), count(*), sum(length_of_stay)::DECIMAL(22, 2) FROM admitted WHERE status = 6
    UNION ALL SELECT 'same_day_discharge', count(*), count(*), sum(length_of_stay)::DECIMAL(22, 2)
    FROM stayed WHERE discharge_date::DATE = date_key
    UNION ALL SELECT 'discharge_before_admission', count(*), count(*), sum(length_of_stay)::DECIMAL(22, 2)
    FROM stayed WHERE discharge_date::DATE < date_key
    UNION ALL SELECT 'future_open_stay', count(*), count(*), sum(length_of_stay)::DECIMAL(22, 2)
    FROM stayed WHERE discharge_date IS NULL AND date_key > DATE '2024-03-10'
    UNION ALL SELECT 'null_payer_revenue', (SELECT count(*) FROM bill_services WHERE payer_id IS NULL),
        count(*), sum(net_amount)
    FROM revenue WHERE payer_id IS NULL
    UNION ALL SELECT 'odd_payer_revenue', (SELECT count(*) FROM bill_services WHERE payer_id <= 0),
        count(*), sum(net_amount)
    FROM revenue WHERE payer_id <= 0
    UNION ALL SELECT 'null_payer_to_collect', (SELECT count(*) FROM bill_services WHERE payer_id IS NULL),
        count(*), sum(total_to_collect)
    FROM {{ view_amount_to_collect }}
)
SELECT * REPLACE (coalesce(view_total, 0) AS view_total) FROM cases
