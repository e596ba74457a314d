SELECT
    (SELECT count(*) FROM codes) AS codes,
    (SELECT count(*) FROM staff) AS staff,
    (SELECT count(*) FROM patients) AS patients,
    (SELECT count(*) FROM patient_visits) AS patient_visits,
    (SELECT count(*) FROM beds) AS beds,
    (SELECT count(*) FROM admissions) AS admissions,
    (SELECT count(*) FROM patient_statement) AS patient_statement,
    (SELECT count(*) FROM bill_services) AS bill_services,
    (SELECT count(*) FROM statement_transactions) AS statement_transactions,
    (SELECT count(*) FROM cashier_funds) AS cashier_funds,
    (SELECT count(*) FROM appointments) AS appointments
