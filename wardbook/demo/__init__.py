"""Synthetic hospital data at any scale, for demos and load tests that must not expose real patient data."""
