"""Detect and correct persistent level shifts, such as those caused by relocating or replacing a sensor.

Weather is common to a region while a shift affects one location, so a shift appears as a change point in the
difference between the location and its regional median. Each series is split into *segments*, each with its own
level. Each iteration

1. computes the regional median from all series after subtracting their current levels,
2. finds the most significant change point in each segment's differences, and
3. splits every segment that has one.

The median is robust to a few shifts, so all series in a region are split in the same iteration, and the iteration
count depends only on the number of shifts within one series. Regions with a change point are reprocessed until no
segment is split. By then, a spurious split caused by a neighbour's shift no longer shows a level change, and is merged
back. Regions are grid cells with a margin, so the cost scales with rows rather than pairs of neighbours. Every
iteration replicates a series to several regions, so it is shuffled in *blocks*: one row holding several weeks of
dates and means.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    grid_cell,
    has_valid_coordinates,
    surrounding_cells,
    with_cartesian_position,
)
from skyledger.functions.values import is_finite
from skyledger.operators.daily import DATE_KEY
from skyledger.operators.joins import join_null_safe, with_group_aggregates
from skyledger.operators.ranking import get_latest_value
from skyledger.operators.skew import (
    SkewedKeys,
    detect_skewed_keys,
    by_key,
    per_location,
)
from skyledger.schemas import DATE, DOUBLE, STRING, columns
from skyledger.session import materialize, drop_step_tables, create_local_df, step_scope
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

# A location's first segment has a null ``start_date``. Levels are relative: only their differences are meaningful.
MODEL = Table(
    "series_segments", columns(location_name=STRING, start_date=DATE, level=DOUBLE)
)

_BLOCK_DAYS = 32


@dataclass(frozen=True)
class ShiftTestConfig:
    """Shift detection thresholds. ``min_score`` is a t statistic, set high because daily errors are correlated."""

    region_km: float = 100.0
    min_neighbours: int = 2
    min_days: int = 20
    min_shift_c: float = 0.5
    min_score: float = 8.0


@per_location
def daily_series(daily: DataFrame) -> DataFrame:
    """Return the latest ``temp_mean`` per location and date, dropping non-finite values."""
    return get_latest_value(daily, DATE_KEY, "temp_mean").filter(is_finite("temp_mean"))


def fit(
    series: DataFrame, sites: DataFrame, test: ShiftTestConfig = ShiftTestConfig()
) -> DataFrame:
    """Return the segments of every location that has enough days with enough neighbours to be tested."""
    regions = with_cartesian_position(sites.filter(has_valid_coordinates())).select(
        "location_name",
        grid_cell(test.region_km).alias("region"),
        surrounding_cells(test.region_km).alias("reach"),
    )
    with step_scope(series.sparkSession) as keep:
        active_regions = regions = materialize(_filter_occupied_regions(regions))
        blocks = materialize(_group_into_blocks(series))
        compute_differences = partial(
            _compute_regional_differences,
            blocks,
            busy=_find_skewed_regions(series, regions),
            test=test,
        )
        # The first pass only initializes levels. Without them, a warm neighbour coming online would look like a shift.
        empty_segments = create_local_df(series.sparkSession, [], MODEL.schema)
        segments = materialize(
            _compute_segment_levels(compute_differences(regions, empty_segments), test)
        )
        while True:
            change_points = materialize(
                _best_steps(compute_differences(active_regions, segments), test)
            )
            unchanged_segments = join_null_safe(
                segments, change_points, ["location_name", "start_date"], "left_anti"
            )
            segments, previous_segments = (
                materialize(
                    unchanged_segments.union(_split_at_change_points(change_points))
                ),
                segments,
            )
            if change_points.filter("significant").isEmpty():
                return keep(
                    _compute_segment_levels(
                        compute_differences(
                            regions, _drop_spurious_shifts(segments, test)
                        ),
                        test,
                    )
                )
            active_regions = materialize(
                _filter_affected_regions(change_points.filter("significant"), regions)
            )
            drop_step_tables(change_points, previous_segments)


def predict(series: DataFrame, segments: DataFrame) -> DataFrame:
    """Adjust each earlier segment to its location's latest level.

    A series without segments is left unadjusted with ``tested`` set to false. It may still contain shifts.
    """
    latest_level = F.try_element_at("segments", F.lit(-1))["level"]
    adjustment = F.coalesce(latest_level - F.col("level"), F.lit(0.0))
    return _with_current_segment(_with_segments(series, segments)).select(
        *DATE_KEY,
        "temp_mean",
        F.col("segments").isNotNull().alias("tested"),
        F.col("start_date").alias("last_shift_date"),
        adjustment.alias("adjustment"),
        (F.col("temp_mean") + adjustment).alias("adjusted_temp_mean"),
    )


def train(warehouse: Warehouse, daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Fit and store the segments, and return every daily mean with its adjustment."""
    series = materialize(daily_series(daily))
    return predict(series, warehouse.replace(MODEL, fit(series, sites)))


def _filter_affected_regions(locations: DataFrame, regions: DataFrame) -> DataFrame:
    """Filter ``regions`` to those whose median depends on any of the given locations."""
    members = regions.select(
        "location_name", "region", F.explode("reach").alias("entered")
    )
    affected_cells = (
        members.join(locations, "location_name", "left_semi")
        .select("entered")
        .distinct()
    )
    reach = F.sort_array(F.collect_list("entered")).alias("reach")
    return (
        members.join(affected_cells, "entered")
        .groupBy("location_name", "region")
        .agg(reach)
    )


def _filter_occupied_regions(regions: DataFrame) -> DataFrame:
    """Restrict each ``reach`` to cells that contain a location, since only their medians are used."""
    cell_pairs = regions.select("region", F.explode("reach").alias("entered"))
    occupied_pairs = cell_pairs.join(
        regions.selectExpr("region AS entered").distinct(), "entered", "left_semi"
    )
    cells = occupied_pairs.groupBy("region").agg(
        F.collect_set("entered").alias("cells")
    )
    return (
        regions.join(cells, "region")
        .withColumn("reach", F.array_intersect("reach", "cells"))
        .drop("cells")
    )


def _find_skewed_regions(series: DataFrame, regions: DataFrame) -> SkewedKeys:
    """Find regions with too many locations for one task, and estimate the total row count across all regions."""
    skewed_keys = detect_skewed_keys(
        regions.select(F.explode("reach").alias("region")), ["region"]
    )
    avg_fanout = regions.agg(F.avg(F.size("reach"))).first()[0] or 0
    return replace(skewed_keys, total_rows=round(series.count() * avg_fanout))


def _group_into_blocks(series: DataFrame) -> DataFrame:
    block = F.floor(F.unix_date("obs_date") / _BLOCK_DAYS).alias("block")
    days = F.sort_array(F.collect_list(F.struct("obs_date", "temp_mean"))).alias("days")
    blocks = series.groupBy("location_name", block).agg(days)
    return blocks.select("location_name", "block", "days.obs_date", "days.temp_mean")


def _with_segments(rows: DataFrame, segments: DataFrame) -> DataFrame:
    segments_by_location = segments.groupBy("location_name").agg(
        F.sort_array(F.collect_list(F.struct("start_date", "level"))).alias("segments")
    )
    return rows.join(segments_by_location, "location_name", "left")


def _with_current_segment(series: DataFrame) -> DataFrame:
    current_segment = F.expr(
        "array_max(filter(segments, segment -> nvl(segment.start_date <= obs_date, true)))"
    )
    return series.select("*", F.inline_outer(F.array(current_segment)))


def _compute_regional_differences(
    blocks: DataFrame,
    regions: DataFrame,
    segments: DataFrame,
    busy: SkewedKeys,
    test: ShiftTestConfig,
) -> DataFrame:
    """Compute ``gap``, the difference between each daily mean and its regional median."""
    replicated_blocks = (
        _with_segments(blocks.join(regions, "location_name"), segments)
        .select("*", F.posexplode("reach").alias("place", "entered"))
        .withColumn("at_home", F.expr("place + 1 = array_position(reach, region)"))
        .selectExpr(*blocks.columns, "segments", "at_home", "entered AS region")
    )
    subtract_median = partial(_subtract_regional_median, test=test)
    return by_key(
        replicated_blocks,
        ["region", "block"],
        subtract_median,
        partial(subtract_median, busy=True),
        busy,
    )


def _subtract_regional_median(
    sent: DataFrame, test: ShiftTestConfig, busy: bool = False
) -> DataFrame:
    passthrough_cols = ["location_name", "region", "block", "segments", "at_home"]
    days = _with_current_segment(
        sent.select(*passthrough_cols, F.inline(F.arrays_zip("obs_date", "temp_mean")))
    )
    level_adjusted = days.withColumn("weather", F.expr("temp_mean - nvl(level, 0)"))
    # Take the lower and upper medians, which are equal for an odd count.
    regional_aggs = {
        "middle": F.percentile_approx("weather", [0.5, 0.5 + 1e-9], 10_000),
        "locations": F.count("*"),
    }
    return (
        with_group_aggregates(
            level_adjusted, ["region", "block", "obs_date"], regional_aggs, busy
        )
        .filter(F.col("at_home") & (F.col("locations") > test.min_neighbours))
        .selectExpr(
            *DATE_KEY, "start_date", "temp_mean - (middle[0] + middle[1]) / 2 AS gap"
        )
    )


def _compute_segment_levels(differences: DataFrame, test: ShiftTestConfig) -> DataFrame:
    """Compute each segment's level, keeping only series long enough to contain a change point."""
    segments = differences.groupBy("location_name", "start_date")
    levels = segments.agg(F.avg("gap").alias("level"), F.count("*").alias("days"))
    total_days = F.sum("days").over(Window.partitionBy("location_name"))
    return (
        levels.withColumn("days", total_days)
        .filter(F.col("days") >= 2 * test.min_days)
        .select(MODEL.schema.names)
    )


def _best_steps(differences: DataFrame, test: ShiftTestConfig) -> DataFrame:
    """Return each segment's level and best change point: the date with the most significant shift in mean."""
    segment_window = Window.partitionBy("location_name", "start_date").orderBy(
        "obs_date"
    )
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = F.count("*").over(full_window)
    days_before = F.count("*").over(preceding_window)
    mean_before = F.avg("gap").over(preceding_window)
    mean_after = (
        F.sum("gap").over(full_window) - F.sum("gap").over(preceding_window)
    ) / (days - days_before)

    explained_sum_squares = F.expr(
        "pow(after - before, 2) * days_before * (days - days_before) / days"
    )
    residual_variance = F.greatest(
        F.col("variance") - explained_sum_squares / F.col("days"), F.lit(1e-12)
    )
    has_min_days = F.expr("least(days_before, days - days_before)") >= test.min_days
    candidate = F.struct(
        F.sqrt(explained_sum_squares / residual_variance).alias("score"),
        "obs_date",
        "before",
        "after",
    )
    is_significant = (F.col("score") >= test.min_score) & (
        F.expr("abs(after - before)") >= test.min_shift_c
    )
    # Sort by series first so that the shuffle data compresses much better.
    return (
        differences.sortWithinPartitions(*DATE_KEY)
        .withColumns(
            {
                "days": days,
                "days_before": days_before,
                "before": mean_before,
                "after": mean_after,
                "variance": F.var_pop("gap").over(full_window),
            }
        )
        .groupBy("location_name", "start_date")
        .agg(
            F.avg("gap").alias("level"),
            F.max(F.when(has_min_days, candidate)).alias("step"),
        )
        .select(*MODEL.schema.names, "step.*")
        .withColumn("significant", is_significant.eqNullSafe(True))
    )


def _split_at_change_points(change_points: DataFrame) -> DataFrame:
    """Split segments at each significant change point."""
    segments_sql = """IF(significant,
        array(struct(start_date, before AS level), struct(obs_date AS start_date, after AS level)),
        array(struct(start_date, level)))"""
    return change_points.selectExpr("location_name", f"inline({segments_sql})")


def _drop_spurious_shifts(segments: DataFrame, test: ShiftTestConfig) -> DataFrame:
    shift = F.col("level") - F.lag("level").over(
        Window.partitionBy("location_name").orderBy("start_date")
    )
    is_first_or_shifted = F.col("start_date").isNull() | (
        F.abs("shift") >= test.min_shift_c
    )
    return segments.withColumn("shift", shift).filter(is_first_or_shifted).drop("shift")
