"""Structured Streaming jobs that incrementally update warehouse tables.

Late-arriving rows are never dropped, and results do not depend on arrival order, batch boundaries or restarts.
Each job takes streaming DataFrames and a warehouse and returns a ``DataStreamWriter``. Set a trigger and
call ``start`` to run it.
"""
