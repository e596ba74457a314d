SELECT status, count(*) AS bookings FROM appointments GROUP BY ALL ORDER BY ALL
