"""Batch jobs that write tables. Each is safe to rerun; ``queries`` runs them on a data folder."""
