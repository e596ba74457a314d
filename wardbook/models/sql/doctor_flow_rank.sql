WITH RECURSIVE visits AS (
    SELECT
        doctor_id, lag(doctor_id) OVER history AS origin,
        visit_date::DATE - lag(visit_date::DATE) OVER history AS days_apart
    FROM patient_visits
    WHERE doctor_id IS NOT NULL AND visit_date IS NOT NULL
    WINDOW history AS (PARTITION BY patient_id ORDER BY visit_date, id)
), moves AS (
    SELECT origin, doctor_id AS destination FROM visits WHERE origin <> doctor_id AND days_apart <= 60
), doctors AS (
    SELECT
        doctor_id, count(*) OVER () AS n, list(doctor_id) OVER () AS everyone,
        (SELECT count(*) FROM moves WHERE destination = doctor_id) AS moves_in,
        (SELECT count(*) FROM moves WHERE origin = doctor_id) AS moves_out
    FROM (SELECT DISTINCT doctor_id FROM visits)
), shares AS (
    SELECT origin, destination, n, 1 / moves_out AS share FROM moves JOIN doctors ON doctor_id = origin
    UNION ALL
    SELECT doctor_id, unnest(everyone), n, if(moves_out = 0, 1 / n, 0) FROM doctors
), scores AS (
    SELECT 0 AS step, doctor_id, 1 / n AS score FROM doctors
    UNION ALL
    SELECT step + 1, destination, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON origin = doctor_id
    WHERE step < 20
    GROUP BY step, destination, n
)
SELECT doctor_id, moves_in, moves_out, score FROM doctors JOIN scores USING (doctor_id) WHERE step = 20
