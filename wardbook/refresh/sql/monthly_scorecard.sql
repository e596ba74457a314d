WITH events AS (
    SELECT billing_date AS day, net_amount AS revenue FROM {{ view_revenue_lines }}
    UNION ALL BY NAME SELECT date_key AS day, signed_amount AS cash FROM {{ receipts }}
    UNION ALL BY NAME SELECT date_key AS day, id AS visit FROM {{ view_visits }}
    UNION ALL BY NAME SELECT date_key AS day, id AS admission FROM {{ view_admissions }} WHERE status IS DISTINCT FROM 6
    UNION ALL BY NAME SELECT date_key AS day, id AS booking, appointment_status FROM {{ view_appointments }}
    UNION ALL BY NAME SELECT date_key AS day, id AS patient FROM {{ view_patients }}
)
SELECT
    date_trunc('month', day)::DATE AS month,
    coalesce(sum(revenue), 0) AS net_revenue, coalesce(sum(cash), 0) AS collected,
    count(visit) AS visits, count(admission) AS admissions, count(booking) AS bookings,
    count(*) FILTER (appointment_status = 'No Show') AS no_shows, count(patient) AS new_patients
FROM events
GROUP BY ALL
