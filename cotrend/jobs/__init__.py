"""Batch jobs that keep the warehouse tables up to date. Each is safe to interrupt and rerun."""
