SELECT
    receipt.id, date_key, amount, payment_code, handled.id AS cashier_fund_id,
    handled.fund_id AS cashier_row_fund_id, handled.staff_id, staff.full_name AS cashier_name
FROM {{ receipts }} receipt
LEFT JOIN cashier_funds handled ON handled.receipt_id = receipt.id
LEFT JOIN staff ON staff.id = handled.staff_id
QUALIFY row_number() OVER (PARTITION BY receipt.id ORDER BY handled.id) = 1
