SELECT stay.* REPLACE (
    CASE
        WHEN status = 6 OR discharge_date IS NOT NULL THEN length_of_stay
        WHEN today = date_key THEN 1
        ELSE today - date_key
    END::INTEGER AS length_of_stay
)
FROM {{ view_admissions }} stay, run
