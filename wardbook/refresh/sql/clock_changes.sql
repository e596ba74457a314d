WITH stays AS (
    SELECT id, admission_date::DATE AS day FROM {{ stays }} WHERE discharge_date IS NULL
), on_both_dates (field, id, value) AS (
    SELECT 'length_of_stay', id, [
        if(today = day, 1, today - day)::VARCHAR
        FOR today IN [DATE '2023-12-31', DATE '2024-03-10']
    ]
    FROM stays
    UNION ALL
    SELECT 'appointment_status', id, [
        if(appointment_date < today, 'No Show', if(status = 1, 'Booked', 'Confirmed'))
        FOR today IN [DATE '2023-12-31', DATE '2024-03-10']
    ]
    FROM appointments WHERE status IN (1, 2)
    UNION ALL
    SELECT 'age_group', id, [
        CASE
            WHEN age < 18 THEN '0 - 17' WHEN age < 35 THEN '18 - 34' WHEN age < 50 THEN '35 - 49'
            WHEN age < 65 THEN '50 - 64' ELSE '65+'
        END
        FOR age IN [2023 - year(birth_date), 2024 - year(birth_date)]
    ]
    FROM patients WHERE birth_date IS NOT NULL
)
SELECT field, id, value[1] AS old_value, value[2] AS new_value FROM on_both_dates WHERE value[1] <> value[2]
