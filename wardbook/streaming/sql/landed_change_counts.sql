SELECT
    source_table, changed_at::DATE AS change_date, count(*) AS changes, count(DISTINCT row_id) AS rows_touched,
    count(*) FILTER (extract_date - changed_at::DATE > 1) AS late_changes, max(change_id) AS last_change_id
FROM (SELECT DISTINCT * FROM change_feed)
GROUP BY ALL
