SELECT patient_id, billing_date AS date_key, net_amount AS total_to_collect FROM {{ owed_lines }}
