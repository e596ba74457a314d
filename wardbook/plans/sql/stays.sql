SELECT *, coalesce(discharge_date, TIMESTAMP '2024-03-10 12:00:00') AS ends
FROM admissions
WHERE admission_date IS NOT NULL AND status IS DISTINCT FROM 6
