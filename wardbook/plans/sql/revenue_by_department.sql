SELECT
    section_id, title, foreign_title,
    count(*) AS line_count, sum(gross_amount) AS gross, sum(discount_amt) AS discount, sum(net_amount) AS net,
    ((((net * 200)::HUGEINT + line_count) // (2 * line_count))::BIGINT * 0.01)::DECIMAL(12, 2) AS average_line,
    net / nullif(sum(net) OVER (), 0) AS net_share
FROM {{ view_revenue_lines }}
LEFT JOIN codes ON codes.id = section_id AND group_code = 'SECTION'
GROUP BY section_id, title, foreign_title
