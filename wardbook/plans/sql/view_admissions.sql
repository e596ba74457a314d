WITH measured AS (
    SELECT *, coalesce(discharge_date::DATE, DATE '2024-03-10') - admission_date::DATE AS days FROM admissions
)
SELECT
    id, patient_id, section_id, bed_id, dealing_type, status, admission_date, discharge_date,
    admission_date::DATE AS date_key,
    CASE
        WHEN status = 6 THEN 0
        WHEN days IS NULL THEN NULL
        WHEN discharge_date IS NULL AND days < 0 THEN days
        ELSE greatest(days, 1)
    END::INTEGER AS length_of_stay,
    coalesce(
        MAP {
            1: 'In-Hospital', 2: 'Release Permission', 3: 'Drug Card Closed',
            4: 'Finance Settled', 5: 'Final Discharge', 6: 'Canceled'
        }[status],
        'None'
    ) AS admission_status
FROM measured
