WITH lines AS (
    SELECT billing_date, net_amount AS earlier, NULL AS later FROM {{ view_revenue_lines }}
    UNION ALL
    SELECT coalesce(issue_date, bill.created_date)::DATE, NULL, net_amount
    FROM {{ merged_bill_lines }} line
    JOIN {{ merged_statements }} bill ON bill.id = line.statement_id AND bill.status = 3
    WHERE line.status = 1 AND net_amount >= 0 AND action_id IS NOT NULL
)
SELECT
    date_trunc('month', billing_date)::DATE AS month,
    count(earlier) AS lines_before, coalesce(sum(earlier), 0) AS net_before,
    count(later) AS lines_after, coalesce(sum(later), 0) AS net_after
FROM lines
GROUP BY ALL
