SELECT
    id,
    change_id,
    CASE
        WHEN earlier.id IS NULL AND later.id IS NOT NULL THEN 'inserted'
        WHEN earlier.id IS NOT NULL AND later.id IS NULL THEN 'deleted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated'
        ELSE 'none'
    END AS effect,
    earlier.net_amount AS net_before,
    later.net_amount AS net_after
FROM (SELECT id, max(change_id) AS change_id FROM {{ bill_line_changes }} GROUP BY id)
LEFT JOIN bill_services earlier USING (id)
LEFT JOIN {{ merged_bill_lines }} later USING (id)
