"""Batch jobs that load source data through the data lake zones into warehouse tables."""
