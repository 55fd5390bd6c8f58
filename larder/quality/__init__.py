"""Data quality checks, audits and reconciliations for the source feeds and loaded tables."""
