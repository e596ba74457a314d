SELECT
    id,
    strftime(billing_date, '%Y%m%d')::INTEGER AS date_id,
    if(patient_id IN (SELECT id FROM patients), patient_id, -1) AS patient_key,
    if(staff_id IN (SELECT id FROM staff), staff_id, -1) AS doctor_key,
    if(section_id IN (SELECT id FROM codes WHERE group_code = 'SECTION'), section_id, -1) AS section_key,
    if(payer_id IN (SELECT id FROM codes WHERE group_code = 'PAYER'), payer_id, -1) AS payer_key,
    net_amount,
    discount_amt
FROM {{ view_revenue_lines }}
