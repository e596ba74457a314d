-- For a day no earlier than the view's own.
SELECT booking.* REPLACE (
    if(status IN (1, 2) AND date_key < today, 'No Show', appointment_status) AS appointment_status
)
FROM {{ view_appointments }} booking, run
