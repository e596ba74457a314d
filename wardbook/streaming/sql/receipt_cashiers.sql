SELECT
    id, date_key, amount, (SELECT count(*) FROM cashier_funds WHERE receipt_id = receipt.id) AS cashier_rows, staff_id
FROM {{ view_collections_one_cashier }} receipt
