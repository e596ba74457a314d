WITH described AS (
    SELECT
        *,
        (2024 - year(birth_date))::INTEGER AS age,
        (SELECT title FROM codes WHERE id = patient.nationality_id AND group_code = 'COUNTRY') AS country,
        (SELECT title FROM codes WHERE id = patient.hear_us AND group_code = 'HEAR_US' AND is_active) AS source
    FROM patients patient
)
SELECT
    id, gender_id, nationality_id, hear_us, created_date::DATE AS date_key, age,
    CASE
        WHEN age < 18 THEN '0 - 17' WHEN age < 35 THEN '18 - 34' WHEN age < 50 THEN '35 - 49'
        WHEN age < 65 THEN '50 - 64' ELSE '65+'
    END AS age_group,
    coalesce(MAP {1: 'Male', 2: 'Female'}[gender_id], '-') AS gender,
    coalesce(country, 'Not Specified') AS nationality_label,
    coalesce(source, 'Not Specified') AS source_label
FROM described
