SELECT
    id AS receipt_id, date_key, amount, count(*) AS matches, count(DISTINCT staff_id) AS cashiers,
    sum(amount) - amount AS overstatement
FROM {{ receipts_joined_plainly }}
GROUP BY id, date_key, amount
HAVING count(*) > 1
