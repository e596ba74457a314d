WITH bookings AS (
    SELECT
        booking.*,
        patients.id IS NULL AS unknown,
        booking.gender_id <> patients.gender_id AS conflicts,
        EXISTS (
            FROM patient_visits visit
            WHERE visit.patient_id = booking.patient_id AND visit.doctor_id = booking.resource_id
                AND visit.visit_date::DATE = booking.appointment_date::DATE
        ) AS visited
    FROM appointments booking
    LEFT JOIN patients ON patients.id = booking.patient_id
)
SELECT
    date_trunc('month', appointment_date)::DATE AS month, resource_id, count(*) AS bookings,
    count(*) FILTER (status IN (3, 6) AND NOT visited) AS completed_without_visit,
    count(*) FILTER (visited AND (status = 5 OR status IN (1, 2) AND appointment_date < DATE '2024-03-10'))
        AS no_show_with_visit,
    count(*) FILTER (unknown) AS unknown_patient,
    count(*) FILTER (conflicts) AS gender_conflict
FROM bookings
GROUP BY ALL
