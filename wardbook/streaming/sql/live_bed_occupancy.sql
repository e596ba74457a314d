WITH winners AS (FROM {{ winning_changes }} WHERE source_table = 'admissions'),
stays AS (
    SELECT bed_id, status FROM admissions WHERE id NOT IN (SELECT row_id FROM winners)
    UNION ALL
    SELECT (body ->> 'bed_id')::BIGINT, (body ->> 'status')::INTEGER FROM winners WHERE op <> 'D'
)
SELECT
    section_id, class_id, count(*) AS beds,
    count(*) FILTER (id IN (SELECT bed_id FROM stays WHERE status BETWEEN 1 AND 4)) AS occupied,
    count(*) FILTER (id IN (SELECT bed_id FROM stays WHERE status BETWEEN 1 AND 4)) / count(*) AS occupancy
FROM beds
GROUP BY section_id, class_id
