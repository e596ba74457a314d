SELECT
    date_trunc('month', visit_date)::DATE AS month, section_id, doctor_id,
    count(*) FILTER (visit_number = 1) AS new_visits, count(*) FILTER (visit_number > 1) AS returning_visits,
    new_visits / count(*) AS new_share
FROM {{ numbered_visits }}
GROUP BY month, section_id, doctor_id
