-- All revenue is rebuilt for every extract's day and the day before, and the two are compared.
WITH extracts AS (
    SELECT DISTINCT extract_date FROM change_feed
), days AS (
    SELECT DISTINCT unnest([extract_date - 1, extract_date]) AS day FROM extracts
), winners AS (
    FROM {{ usable_changes }} JOIN days ON extract_date <= day
    QUALIFY change_id = max(change_id) OVER (PARTITION BY day, source_table, row_id)
), bills AS (
    SELECT day, id, status, coalesce(issue_date, created_date) AS billed
    FROM patient_statement, days
    WHERE id NOT IN (SELECT row_id FROM winners WHERE source_table = 'patient_statement' AND winners.day = days.day)
    UNION ALL
    SELECT
        day, row_id, (body ->> 'status')::INTEGER, coalesce(body ->> 'issue_date', body ->> 'created_date')::TIMESTAMP
    FROM winners WHERE source_table = 'patient_statement' AND op <> 'D'
), lines AS (
    FROM days, bill_services
    WHERE id NOT IN (SELECT row_id FROM winners WHERE source_table = 'bill_services' AND winners.day = days.day)
    UNION ALL
    SELECT day, line.* EXCLUDE (change_id, op)
    FROM {{ bill_line_changes }} line JOIN winners ON winners.change_id = line.change_id AND line.op <> 'D'
), revenue AS (
    SELECT lines.day, lines.id, date_trunc('month', billed)::DATE AS month, net_amount
    FROM lines JOIN bills ON bills.day = lines.day AND bills.id = statement_id AND bills.status = 3
    WHERE lines.status = 1 AND net_amount >= 0 AND action_id IS NOT NULL
), compared AS (
    FROM (SELECT day, id, month, net_amount AS later FROM revenue)
    FULL JOIN (SELECT day + 1 AS day, id, month, net_amount AS earlier FROM revenue) USING (day, id, month)
)
SELECT
    extract_date, month,
    count(*) FILTER (earlier IS NULL) AS lines_in, coalesce(sum(later) FILTER (earlier IS NULL), 0) AS net_in,
    count(*) FILTER (later IS NULL) AS lines_out, coalesce(sum(earlier) FILTER (later IS NULL), 0) AS net_out,
    count(*) FILTER (earlier <> later) AS lines_repriced, coalesce(sum(later - earlier), 0) AS net_repriced,
    coalesce(sum(later), 0) AS closing_net
FROM compared JOIN extracts ON extract_date = day
GROUP BY extract_date, month
HAVING lines_in + lines_out + lines_repriced > 0
