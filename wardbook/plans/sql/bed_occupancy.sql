WITH marked AS (
    SELECT *, EXISTS (FROM admissions stay WHERE stay.bed_id = beds.id AND stay.status BETWEEN 1 AND 4) AS named
    FROM beds
)
SELECT
    class_id, title AS class_name, count(*) AS beds, count(*) FILTER (named OR status = 2) AS occupied,
    count(*) FILTER (status = 2 AND NOT named) AS stale, occupied / count(*) AS occupancy
FROM marked
LEFT JOIN codes ON codes.id = class_id AND group_code = 'CLASS'
GROUP BY class_id, title
