WITH discharges AS (
    SELECT
        *,
        EXISTS (
            FROM {{ stays }} other
            WHERE other.patient_id = stay.patient_id AND other.id <> stay.id
                AND other.admission_date > stay.discharge_date
                AND other.admission_date::DATE - stay.discharge_date::DATE <= 30
        ) AS came_back
    FROM admissions stay
    WHERE status = 5 AND discharge_date >= admission_date AND discharge_date::DATE <= DATE '2024-02-08'
)
SELECT
    date_trunc('month', discharge_date)::DATE AS month, section_id, count(*) AS discharges,
    count(*) FILTER (came_back) AS readmitted, readmitted / count(*) AS readmission_rate
FROM discharges
GROUP BY month, section_id
