WITH entries (page, breakdown, member, day, amount, gross, discount) AS (
    SELECT
        'revenue', unnest(['total', 'revenue_type', 'section_id', 'staff_id', 'payer_id']),
        unnest([NULL, revenue_type, section_id::VARCHAR, staff_id::VARCHAR, payer_id::VARCHAR]),
        billing_date, net_amount, gross_amount, discount_amt
    FROM {{ view_revenue_lines }}
    UNION ALL
    SELECT
        'collections', unnest(['total', 'fund_id', 'payment_method_label', 'staff_id']),
        unnest([NULL, fund_id::VARCHAR, payment_method_label, staff_id::VARCHAR]),
        date_key, if(payment_code = 2, -amount, amount), NULL, NULL
    FROM {{ view_collections }} JOIN (SELECT id, staff_id FROM {{ view_collections_one_cashier }}) USING (id)
    UNION ALL
    SELECT unnest(['revenue', 'collections']), 'total', NULL, NULL, NULL, NULL, NULL
), dated AS (
    SELECT *, day BETWEEN '2023-11-15' AND '2024-02-14' AS now, day BETWEEN '2022-11-15' AND '2023-02-14' AS prior
    FROM entries
)
SELECT
    page, breakdown, member, count(*) FILTER (now) AS row_count,
    coalesce(sum(dated.amount) FILTER (now), 0) AS amount,
    if(page = 'revenue', coalesce(sum(gross) FILTER (now), 0), NULL) AS gross,
    if(page = 'revenue', coalesce(sum(discount) FILTER (now), 0), NULL) AS discount,
    sum(dated.amount) FILTER (prior) AS prior_amount,
    CASE WHEN page = 'collections' AND breakdown = 'total' THEN (
        SELECT coalesce(sum(total_to_collect), 0) FROM {{ view_amount_to_collect }}
        WHERE date_key BETWEEN '2023-11-15' AND '2024-02-14'
    ) - coalesce(sum(dated.amount) FILTER (now), 0) END AS balance
FROM dated
GROUP BY page, breakdown, member
HAVING row_count > 0 OR breakdown = 'total'
