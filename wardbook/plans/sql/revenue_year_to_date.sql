WITH daily AS (SELECT *, (billing_date - INTERVAL 1 YEAR)::DATE AS year_ago FROM {{ daily_department_revenue }})
SELECT *, ytd_net - prior_ytd_net AS variance
FROM (
    SELECT
        section_id, billing_date, net,
        (
            SELECT sum(other.net) FROM daily other
            WHERE other.section_id IS NOT DISTINCT FROM this.section_id
                AND year(other.billing_date) = year(this.billing_date) AND other.billing_date <= this.billing_date
        ) AS ytd_net,
        (
            SELECT coalesce(sum(other.net), 0) FROM daily other
            WHERE other.section_id IS NOT DISTINCT FROM this.section_id
                AND year(other.billing_date) = year(this.year_ago) AND other.billing_date <= this.year_ago
        ) AS prior_ytd_net
    FROM daily this
)
