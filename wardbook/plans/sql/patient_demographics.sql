WITH labels AS (
    SELECT
        unnest(['age_group', 'gender', 'nationality', 'source']) AS dimension,
        unnest([age_group, gender, nationality_label, source_label]) AS label
    FROM {{ view_patients }}
)
SELECT dimension, label, count(*) AS patients, count(*) / (SELECT count(*) FROM patients) AS share
FROM labels
GROUP BY dimension, label
