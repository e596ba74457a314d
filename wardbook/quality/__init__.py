"""Data quality checks for the reports: constraints, reconciliations, audits and samples."""
