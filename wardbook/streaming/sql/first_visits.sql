SELECT
    patient_id, count(*) OVER patient AS visits, id AS first_visit_id, visit_date::DATE AS first_date,
    section_id AS first_section_id, (max(visit_date) OVER patient)::DATE AS last_date
FROM {{ numbered_visits }}
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY visit_number = 1
