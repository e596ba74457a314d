"""Jobs that load source tables, build derived tables and refresh stored copies."""
