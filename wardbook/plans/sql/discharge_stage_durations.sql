WITH changes AS (
    SELECT change_id, row_id, changed_at, (body ->> 'status')::INTEGER AS status
    FROM {{ usable_changes }}
    WHERE source_table = 'admissions' AND op <> 'D' AND (body ->> 'status') IS NOT NULL
), stages AS (
    FROM changes QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY row_id ORDER BY change_id)
), timed AS (
    SELECT
        status AS from_status,
        lead(status) OVER history AS to_status,
        date_diff('microsecond', changed_at, lead(changed_at) OVER history) / 3600e6 AS hours
    FROM stages
    WINDOW history AS (PARTITION BY row_id ORDER BY change_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM timed
WHERE to_status IS NOT NULL
GROUP BY ALL
