"""Readers for the source tables and their change feed, and storage for job output."""
