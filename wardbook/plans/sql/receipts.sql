SELECT *, created_date::DATE AS date_key, if(payment_code = 2, -amount, amount) AS signed_amount
FROM statement_transactions
WHERE status = 1 AND payment_code IN (1, 2, 4)
