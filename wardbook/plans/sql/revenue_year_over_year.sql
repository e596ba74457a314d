WITH periods AS (
    SELECT grain, date_trunc(grain, billing_date)::DATE AS period_start, section_id, sum(net_amount) AS net
    FROM (SELECT *, unnest(['month', 'year']) AS grain FROM {{ view_revenue_lines }})
    GROUP BY ALL
)
SELECT
    later.*, earlier.net AS prior_net, later.net - earlier.net AS variance,
    variance / nullif(prior_net, 0) AS variance_ratio,
    CASE WHEN variance > 0 THEN 'up' WHEN variance < 0 THEN 'down' WHEN variance = 0 THEN 'flat' END AS direction
FROM periods later
LEFT JOIN periods earlier
    ON earlier.grain = later.grain
    AND earlier.section_id IS NOT DISTINCT FROM later.section_id
    AND earlier.period_start = later.period_start - INTERVAL 1 YEAR
