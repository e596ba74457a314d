SELECT
    date_trunc('month', billing_date)::DATE AS month, patient_type_label, sum(net_amount) AS net,
    sum(if(revenue_type = 'Cash', net_amount, 0)) AS cash_net,
    sum(if(revenue_type = 'Credit', net_amount, 0)) AS credit_net,
    sum(if(revenue_type = 'Copayment', net_amount, 0)) AS copayment_net,
    cash_net / nullif(net, 0) AS cash_share,
    credit_net / nullif(net, 0) AS credit_share,
    copayment_net / nullif(net, 0) AS copayment_share
FROM {{ view_revenue_lines }}
GROUP BY month, patient_type_label
