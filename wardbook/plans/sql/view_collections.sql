SELECT
    receipt.id, patient_statement_id AS statement_id, amount, payment_code, payment_type, fund_id, date_key,
    bill.patient_id, bill.patient_type_id,
    (SELECT title FROM codes WHERE id = receipt.fund_id AND group_code = 'FUND') AS fund_name,
    (
        SELECT full_name FROM cashier_funds handled JOIN staff ON staff.id = handled.staff_id
        WHERE handled.id = receipt.cashier_id
    ) AS cashier_name,
    MAP {1: 'Payment', 2: 'Refund', 4: 'Down Payment'}[payment_code] AS payment_code_label,
    MAP {1: 'Cash', 2: 'Cheque', 3: 'Credit Card', 4: 'Bank Transfer'}[payment_type] AS payment_method_label,
    coalesce(MAP {1: 'IPD', 2: 'OPD'}[bill.patient_type_id], 'Other') AS patient_type_label
FROM {{ receipts }} receipt
LEFT JOIN patient_statement bill ON bill.id = receipt.patient_statement_id
