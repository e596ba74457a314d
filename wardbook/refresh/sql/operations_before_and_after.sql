WITH earlier (view_name, id, day, total, content) AS (
    SELECT 'view_admissions', id, date_key, length_of_stay, stay::VARCHAR FROM {{ view_admissions }} stay
    UNION ALL
    SELECT 'view_appointments', id, date_key, if(appointment_status = 'No Show', 1, 0), booking::VARCHAR
    FROM {{ view_appointments }} booking
), later (view_name, id, day, total, content) AS (
    WITH run AS (SELECT DATE '2024-04-15' AS today),
    admissions AS {{ merged_admissions }},
    appointments AS {{ merged_appointments }}
    SELECT 'view_admissions', id, date_key, length_of_stay, stay::VARCHAR FROM {{ stays_on_day }} stay
    UNION ALL
    SELECT 'view_appointments', id, date_key, if(appointment_status = 'No Show', 1, 0), booking::VARCHAR
    FROM {{ bookings_on_day }} booking
)
SELECT
    coalesce(earlier.view_name, later.view_name) AS view_name,
    date_trunc('month', coalesce(earlier.day, later.day))::DATE AS month,
    count(earlier.id) AS rows_before, count(later.id) AS rows_after,
    coalesce(sum(earlier.total), 0)::BIGINT AS total_before, coalesce(sum(later.total), 0)::BIGINT AS total_after,
    count(*) FILTER (earlier.content IS DISTINCT FROM later.content) AS changed_rows
FROM earlier FULL JOIN later
    ON earlier.view_name = later.view_name AND earlier.id = later.id
    AND date_trunc('month', earlier.day) IS NOT DISTINCT FROM date_trunc('month', later.day)
GROUP BY ALL
