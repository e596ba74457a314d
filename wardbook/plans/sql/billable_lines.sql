SELECT * FROM bill_services WHERE status = 1 AND net_amount >= 0 AND action_id IS NOT NULL
