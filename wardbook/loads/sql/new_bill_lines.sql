SELECT * EXCLUDE (change_id, op)
FROM {{ bill_line_changes }}
WHERE op = 'I' AND id NOT IN (SELECT id FROM bill_services)
QUALIFY change_id = min(change_id) OVER (PARTITION BY id)
