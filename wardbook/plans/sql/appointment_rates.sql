SELECT
    resource_id, full_name AS doctor_name, count(*) AS bookings,
    count(*) FILTER (appointment_status = 'Completed') AS completed,
    count(*) FILTER (appointment_status = 'Cancelled') AS cancelled,
    count(*) FILTER (appointment_status = 'No Show') AS no_shows,
    count(*) FILTER (appointment_status IN ('Booked', 'Confirmed')) AS pending,
    completed / nullif(completed + cancelled + no_shows, 0) AS completion_rate,
    cancelled / nullif(completed + cancelled + no_shows, 0) AS cancellation_rate,
    no_shows / nullif(completed + cancelled + no_shows, 0) AS no_show_rate
FROM {{ view_appointments }}
LEFT JOIN staff ON staff.id = resource_id
GROUP BY resource_id, full_name
