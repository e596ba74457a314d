SELECT
    staff_id, full_name AS doctor_name,
    count(*) AS line_count, sum(gross_amount) AS gross, sum(discount_amt) AS discount, sum(net_amount) AS net,
    rank() OVER (ORDER BY net DESC)::INTEGER AS net_rank,
    sum(net) OVER (ORDER BY net DESC, staff_id NULLS LAST) / nullif(sum(net) OVER (), 0) AS cumulative_share
FROM {{ view_revenue_lines }}
LEFT JOIN staff ON staff.id = staff_id
GROUP BY staff_id, full_name
