"""Data sources and sinks: input files, landed responses and warehouse tables."""
