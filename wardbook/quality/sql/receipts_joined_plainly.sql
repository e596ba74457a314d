SELECT receipt.id, date_key, amount, handled.staff_id
FROM {{ receipts }} receipt
LEFT JOIN cashier_funds handled ON handled.receipt_id = receipt.id
