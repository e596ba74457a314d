SELECT
    fund_id, fund_name, count(*) AS receipts,
    sum(if(payment_code = 1, amount, 0)) AS payments,
    sum(if(payment_code = 4, amount, 0)) AS down_payments,
    sum(if(payment_code = 2, amount, 0)) AS refunds,
    payments + down_payments - refunds AS collected,
    collected / nullif(sum(collected) OVER (), 0) AS collected_share
FROM {{ view_collections }}
GROUP BY fund_id, fund_name
