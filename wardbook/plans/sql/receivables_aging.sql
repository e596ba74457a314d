WITH credit AS (
    SELECT patient_id, greatest(sum(cash), 0) AS paid FROM {{ account_entries }} GROUP BY patient_id
), unpaid AS (
    SELECT
        patient_id,
        DATE '2024-03-10' - billing_date AS days,
        least(net_amount, greatest(sum(net_amount) OVER oldest_first - paid, 0)) AS rest
    FROM {{ owed_lines }} JOIN credit USING (patient_id)
    WINDOW oldest_first AS (PARTITION BY patient_id ORDER BY billing_date, id)
)
SELECT
    patient_id, sum(rest) AS outstanding,
    sum(if(days <= 30, rest, 0)) AS days_0_30,
    sum(if(days BETWEEN 31 AND 60, rest, 0)) AS days_31_60,
    sum(if(days BETWEEN 61 AND 90, rest, 0)) AS days_61_90,
    sum(if(days > 90, rest, 0)) AS days_over_90
FROM unpaid
GROUP BY patient_id
HAVING sum(rest) > 0
