SELECT
    id, coalesce(patient_id, -1) AS patient_id, resource_id, gender_id, status, appointment_date::DATE AS date_key,
    MAP {1: 'Booked', 2: 'Confirmed', 3: 'Completed', 4: 'Cancelled', 5: 'No Show', 6: 'Completed'}[
        if(status IN (1, 2) AND date_key < DATE '2024-03-10', 5, status)
    ] AS appointment_status,
    coalesce(MAP {1: 'Male', 2: 'Female'}[gender_id], '-') AS gender
FROM appointments
