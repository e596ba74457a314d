SELECT
    date_trunc('month', date_key)::DATE AS month, class_id, title AS class_name,
    count(*) FILTER (admission_status <> 'Canceled') AS admissions,
    count(*) FILTER (admission_status = 'Canceled') AS canceled,
    coalesce(sum(length_of_stay), 0)::BIGINT AS stay_days,
    avg(length_of_stay) FILTER (admission_status <> 'Canceled') AS average_stay
FROM {{ view_admissions }}
LEFT JOIN beds ON beds.id = bed_id
LEFT JOIN codes ON codes.id = class_id AND group_code = 'CLASS'
GROUP BY ALL
