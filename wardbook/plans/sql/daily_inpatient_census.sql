WITH stays AS (
    SELECT
        section_id, admission_date::DATE AS arrives,
        if(discharge_date < admission_date, admission_date, discharge_date)::DATE AS departs
    FROM {{ stays }}
    WHERE arrives <= DATE '2024-03-10'
), stay_on_every_day AS (
    SELECT *, unnest(generate_series(first_day, DATE '2024-03-10', INTERVAL 1 DAY))::DATE AS date_key
    FROM (SELECT *, min(arrives) OVER () AS first_day FROM stays)
)
SELECT
    section_id, date_key,
    count(*) FILTER (arrives = date_key) AS arrivals,
    count(*) FILTER (departs = date_key) AS departures,
    count(*) FILTER (arrives <= date_key AND (departs IS NULL OR departs > date_key)) AS census
FROM stay_on_every_day
GROUP BY ALL
