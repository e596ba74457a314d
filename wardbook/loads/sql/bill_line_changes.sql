SELECT
    change_id,
    op,
    row_id AS id,
    (body ->> 'statement_id')::BIGINT AS statement_id,
    (body ->> 'encounter_id')::BIGINT AS encounter_id,
    (body ->> 'patient_id')::BIGINT AS patient_id,
    (body ->> 'staff_id')::BIGINT AS staff_id,
    (body ->> 'section_id')::BIGINT AS section_id,
    (body ->> 'action_id')::BIGINT AS action_id,
    (body ->> 'payer_id')::BIGINT AS payer_id,
    (body ->> 'net_amount')::DECIMAL(12, 2) AS net_amount,
    coalesce(body ->> 'discount_amt', '0.00')::DECIMAL(12, 2) AS discount_amt,
    coalesce(body ->> 'status', '1')::INTEGER AS status,
    (body ->> 'created_date')::TIMESTAMP AS created_date
FROM {{ usable_changes }}
WHERE source_table = 'bill_services'
