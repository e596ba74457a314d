SELECT
    date_key, source_rows, joined_rows, source_amount, joined_amount, joined_amount - source_amount AS overstatement,
    overstatement / nullif(source_amount, 0) AS inflation, joined_rows = source_rows AS reconciles
FROM (SELECT date_key, count(*) AS source_rows, sum(amount) AS source_amount FROM {{ receipts }} GROUP BY ALL)
JOIN (
    SELECT date_key, count(*) AS joined_rows, sum(amount) AS joined_amount
    FROM {{ receipts_joined_plainly }} GROUP BY ALL
) USING (date_key)
