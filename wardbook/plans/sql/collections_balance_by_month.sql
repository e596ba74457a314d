SELECT
    date_trunc('month', date_key)::DATE AS month, sum(charge) AS to_collect, sum(cash) AS collected,
    to_collect - collected AS balance, sign(balance)::INTEGER AS balance_sign,
    sum(balance) OVER (ORDER BY month) AS running_balance, collected / nullif(to_collect, 0) AS collection_rate
FROM {{ account_entries }}
GROUP BY month
