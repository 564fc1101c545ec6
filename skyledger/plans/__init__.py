"""Batch jobs that apply operators to warehouse tables and commit atomically."""
