"""Models trained on the weather tables.

A fitted model is a table of parameters. ``fit`` computes it with Spark aggregations, ``predict`` joins it
to new rows, and ``train`` saves it to a warehouse and reports holdout metrics. Per-point and per-location
parameters grow with the data, so they are never collected to the driver.
"""
