SELECT
    date_trunc('month', date_key)::DATE AS month, cashier_name, count(*) AS receipts,
    sum(if(payment_code = 1, amount, 0)) AS payments,
    sum(if(payment_code = 4, amount, 0)) AS down_payments,
    sum(if(payment_code = 2, amount, 0)) AS refunds,
    payments + down_payments - refunds AS collected
FROM {{ view_collections }}
GROUP BY month, cashier_name
