WITH services AS (
    SELECT
        year(billing_date)::INTEGER AS billing_year, section_id, action_id,
        count(*) AS line_count, sum(net_amount) AS net
    FROM {{ view_revenue_lines }} JOIN (SELECT id, action_id FROM bill_services) USING (id)
    GROUP BY ALL
)
SELECT
    billing_year, section_id,
    row_number() OVER (PARTITION BY billing_year, section_id ORDER BY net DESC, action_id)::INTEGER AS place,
    action_id, line_count, net, net / nullif(sum(net) OVER (PARTITION BY billing_year, section_id), 0) AS net_share
FROM services
QUALIFY place <= 10
