FROM {{ usable_changes }} QUALIFY change_id = max(change_id) OVER (PARTITION BY source_table, row_id)
