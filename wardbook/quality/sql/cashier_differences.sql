WITH source AS (
    SELECT date_key, staff_id, count(*) AS receipts, sum(amount) AS amount
    FROM {{ receipts }} LEFT JOIN cashier_funds handled ON handled.id = cashier_id
    GROUP BY ALL
), corrected AS (
    SELECT date_key, staff_id, count(*) AS receipts, sum(amount) AS amount
    FROM {{ view_collections_one_cashier }}
    GROUP BY ALL
)
SELECT
    coalesce(source.date_key, corrected.date_key) AS date_key,
    coalesce(source.staff_id, corrected.staff_id) AS staff_id,
    coalesce(source.receipts, 0) AS source_rows, coalesce(corrected.receipts, 0) AS view_rows,
    coalesce(source.amount, 0) AS source_amount, coalesce(corrected.amount, 0) AS view_amount,
    view_amount - source_amount AS difference, source_rows = view_rows AND difference = 0 AS reconciles
FROM source
FULL JOIN corrected ON source.date_key = corrected.date_key AND source.staff_id IS NOT DISTINCT FROM corrected.staff_id
