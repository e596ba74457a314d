"""Stored reporting snapshots, and the full and incremental refreshes that keep them up to date."""
