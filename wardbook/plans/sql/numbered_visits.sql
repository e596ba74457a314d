SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY visit_date::DATE NULLS LAST, id) AS visit_number
FROM patient_visits
