SELECT section_id, billing_date, sum(net_amount) AS net FROM {{ view_revenue_lines }} GROUP BY ALL
