WITH per_patient AS (
    SELECT
        patient.id, source_label, year(date_key)::INTEGER AS registration_year,
        count(line.id) AS lines, coalesce(sum(net_amount), 0) AS earned
    FROM {{ view_patients }} patient
    LEFT JOIN {{ view_revenue_lines }} line ON line.patient_id = patient.id
    GROUP BY ALL
)
SELECT
    source_label, registration_year, count(*) AS patients, count(*) FILTER (lines > 0) AS billed_patients,
    sum(earned) AS net, median(earned::DOUBLE) AS median_net
FROM per_patient
GROUP BY ALL
