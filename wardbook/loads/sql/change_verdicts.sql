SELECT change_id, source_table, op, row_id, copies, verdict FROM {{ checked_changes }}
