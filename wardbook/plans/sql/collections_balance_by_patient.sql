SELECT
    patient_id, sum(charge) AS to_collect, sum(cash) AS collected,
    to_collect - collected AS balance, sign(balance)::INTEGER AS balance_sign
FROM {{ account_entries }}
GROUP BY patient_id
