WITH visits AS (SELECT *, date_trunc('month', visit_date)::DATE AS month FROM patient_visits),
levels AS (
    SELECT 'month' AS level, * REPLACE (NULL AS section_id, NULL AS doctor_id) FROM visits
    UNION ALL SELECT 'department', * REPLACE (NULL AS doctor_id) FROM visits
    UNION ALL SELECT 'doctor', * FROM visits
)
SELECT
    level, month, section_id, doctor_id,
    count(*) AS visits, count(*) FILTER (dealing_type = 1) AS insured_visits, count(DISTINCT patient_id) AS patients
FROM levels
GROUP BY ALL
