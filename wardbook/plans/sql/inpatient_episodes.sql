WITH stays AS (
    SELECT id, patient_id, admission_date AS begins, greatest(admission_date, ends) AS finishes FROM {{ stays }}
), marked AS (
    SELECT *, coalesce(begins > max(finishes) OVER earlier + INTERVAL 24 HOUR, true) AS opens
    FROM stays
    WINDOW earlier AS (PARTITION BY patient_id ORDER BY begins, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), assigned AS (
    SELECT *, last_value(if(opens, id, NULL) IGNORE NULLS) OVER (PARTITION BY patient_id ORDER BY begins, id)
        AS episode_id
    FROM marked
)
SELECT
    episode_id, patient_id, count(*) AS stays, min(begins) AS started, max(finishes) AS ended,
    greatest(ended::DATE - started::DATE, 1)::INTEGER AS episode_days
FROM assigned
GROUP BY episode_id, patient_id
