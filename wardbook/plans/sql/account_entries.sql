SELECT patient_id, date_key, total_to_collect AS charge, 0 AS cash FROM {{ view_amount_to_collect }}
UNION ALL
SELECT patient_id, date_key, 0, if(payment_code = 2, -amount, amount) FROM {{ view_collections }}
