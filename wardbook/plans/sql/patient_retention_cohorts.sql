WITH cohorts AS (
    SELECT patient_id, date_trunc('month', min(visit_date))::DATE AS cohort_month
    FROM patient_visits GROUP BY patient_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts
)
SELECT
    cohort_month, date_diff('month', cohort_month, visit_date::DATE)::INTEGER AS months_since,
    count(DISTINCT patient_id) AS active_patients, cohort_size, active_patients / cohort_size AS retention
FROM patient_visits JOIN sized USING (patient_id)
WHERE visit_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
