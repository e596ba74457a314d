WITH stays AS (FROM {{ stays }} WHERE admission_date < ends)
SELECT stay.id AS admission_id, stay.bed_id, count(*) AS overlapping_stays, min(other.id) AS lowest_other_id
FROM stays stay
JOIN stays other
    ON other.bed_id = stay.bed_id AND other.id <> stay.id
    AND other.admission_date < stay.ends AND stay.admission_date < other.ends
GROUP BY ALL
