"""Normalise location names whose case or spacing variants would split one time series into several."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_canonical_names(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Map each ``location_name`` to a ``canonical_name``, using the ``row_count`` values in ``counts``.

    Variants differ only in case and leading or trailing spaces. Names listed in ``sites`` are unchanged. Other names
    map to the first listed variant in sort order, or else to the most frequent variant, with ties broken by name.
    """
    all_names = counts.select(
        "location_name", "row_count", F.lit(False).alias("listed")
    ).union(sites.select("location_name", F.lit(0), F.lit(True)))
    name_counts = all_names.groupBy("location_name").agg(
        F.sum("row_count").alias("rows"), F.bool_or("listed").alias("listed")
    )
    # Each window partition holds one row per variant, not the underlying records.
    variant_window = Window.partitionBy(F.lower(F.trim("location_name")))
    preferred_name = F.first("location_name").over(
        variant_window.orderBy(F.expr("IF(listed, NULL, -rows)"), "location_name")
    )
    canonical = F.when(F.col("listed"), F.col("location_name")).otherwise(
        preferred_name
    )
    return name_counts.select("location_name", canonical.alias("canonical_name"))


def apply_canonical_names(df: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Replace location names with their canonical names, leaving unmapped names unchanged."""
    joined = df.join(name_mapping, "location_name", "left")
    return joined.withColumn(
        "location_name", F.coalesce("canonical_name", "location_name")
    ).select(df.columns)


def count_name_collisions(keys: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Count rows per ``table_name`` and name whose ``time`` also appears in that table under another variant."""
    rename_targets = name_mapping.filter("location_name != canonical_name").select(
        "canonical_name"
    )
    variant_count = F.count("*").over(
        Window.partitionBy("table_name", "canonical_name", "time")
    )
    return (
        keys.filter("time IS NOT NULL")
        .join(
            name_mapping.join(rename_targets, "canonical_name", "left_semi"),
            "location_name",
        )
        .groupBy("table_name", "canonical_name", "time", "location_name")
        .count()
        .withColumn("spellings", variant_count)
        .filter("spellings > 1")
        .groupBy("table_name", "location_name")
        .agg(F.sum("count").alias("clashing_rows"))
    )
