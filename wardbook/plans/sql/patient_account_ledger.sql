SELECT
    patient_id, date_key, sum(charge) AS charged, sum(cash) AS collected,
    sum(charged - collected) OVER (PARTITION BY patient_id ORDER BY date_key) AS balance
FROM {{ account_entries }}
WHERE patient_id IS NOT NULL
GROUP BY patient_id, date_key
