WITH entries (page, breakdown, member, day, value) AS (
    SELECT
        'visits', unnest(['section_id', 'doctor_id']), unnest([section_id, doctor_id])::VARCHAR, visit_date::DATE,
        if(visit_number = 1, 1, 0)
    FROM {{ numbered_visits }}
    UNION ALL
    SELECT
        'admissions', 'class_id', (SELECT class_id::VARCHAR FROM beds WHERE id = stay.bed_id), date_key,
        if(status = 6, NULL, length_of_stay)
    FROM {{ view_admissions }} stay
    UNION ALL
    SELECT
        'appointments', 'resource_id', resource_id::VARCHAR, date_key,
        MAP {'No Show': 1, 'Completed': 0, 'Cancelled': 0}[appointment_status]
    FROM {{ view_appointments }}
    UNION ALL
    SELECT
        'patients', unnest(['age_group', 'gender', 'nationality_label', 'source_label']),
        unnest([age_group, gender, nationality_label, source_label]), date_key, NULL
    FROM {{ view_patients }}
)
SELECT
    page, breakdown, member, count(*) AS row_count,
    if(page = 'patients', count(*) / sum(count(*)) OVER (PARTITION BY breakdown), avg(value)) AS measure
FROM entries
WHERE day BETWEEN '2023-11-15' AND '2024-02-14'
GROUP BY page, breakdown, member
