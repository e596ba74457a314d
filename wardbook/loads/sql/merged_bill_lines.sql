WITH winners AS (FROM {{ bill_line_changes }} QUALIFY change_id = max(change_id) OVER (PARTITION BY id))
FROM bill_services WHERE id NOT IN (SELECT id FROM winners)
UNION ALL
SELECT * EXCLUDE (change_id, op) FROM winners WHERE op <> 'D'
