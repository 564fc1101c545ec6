"""Gap detection, quality flags and rain events for each location's hourly time series.

Every operator first deduplicates to one row per location and hour or timestamp. Window partitions therefore grow
with the time range covered, not with how often a skewed location is reloaded.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    MICROSECOND,
    interval,
    step_number,
    step_start,
)
from skyledger.functions.values import first_match, next_non_null, drop_missing
from skyledger.operators.counting import explode_first_block, explode_remaining_blocks
from skyledger.operators.hourly import HOUR_KEY
from skyledger.operators.joins import with_group_aggregates
from skyledger.operators.ranking import get_latest_value, get_latest_values
from skyledger.operators.skew import by_key, per_location
from skyledger.schemas import MEASURES

# Physically plausible (min, max) bounds for each measure.
VALID_RANGES = {
    "temp_c": (-90.0, 60.0),
    "rel_humidity_pct": (0.0, 100.0),
    "wind_speed_ms": (0.0, float("inf")),
    "precip_mm": (0.0, float("inf")),
}

HOUR_MICROS = HOUR // MICROSECOND


def is_out_of_range(measure: str) -> Column:
    """Return whether the measure is outside its valid range."""
    return ~F.col(measure).between(*VALID_RANGES[measure])


def _with_hour_number(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("hour", step_number("obs_ts_utc", HOUR))


def find_gaps(hourly: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with no temperature, bounded on both sides by an observed hour."""
    observed_hours = _with_hour_number(
        drop_missing(hourly, *HOUR_KEY, "temp_c")
    ).select("location_name", "hour")
    next_hour = F.lead("hour").over(Window.partitionBy("location_name").orderBy("hour"))
    return (
        observed_hours.distinct()
        .withColumn("missing_hours", next_hour - F.col("hour") - 1)
        .filter(F.col("missing_hours") > 0)
        .select(
            "location_name",
            step_start(F.col("hour") + 1, HOUR).alias("gap_start"),
            step_start(F.col("hour") + F.col("missing_hours"), HOUR).alias("gap_end"),
            "missing_hours",
        )
    )


@per_location
def fill_gaps(hourly: DataFrame, longest_gap: int = 6) -> DataFrame:
    """Resample temperatures to a complete hourly grid, linearly interpolating gaps of up to ``longest_gap`` hours."""
    window = Window.partitionBy("location_name").orderBy("hour")
    temp = F.col("temp_c")
    offset = F.col("offset")
    stride = F.col("stride")
    readings = get_latest_value(
        _with_hour_number(hourly), ["location_name", "hour"], "temp_c"
    ).withColumns(
        {
            "stride": F.coalesce(F.lead("hour").over(window) - F.col("hour"), F.lit(1)),
            "rise": F.lead("temp_c").over(window) - temp,
        }
    )
    grid = explode_first_block(readings, "offset", stride).unionByName(
        explode_remaining_blocks(readings, "offset", stride)
    )
    is_observed = offset == 0
    is_short_gap = stride <= longest_gap + 1
    return grid.select(
        "location_name",
        step_start(F.col("hour") + offset, HOUR).alias("hour_ts"),
        F.when(is_observed, temp)
        .when(is_short_gap, temp + F.col("rise") * offset / stride)
        .alias("temp_c"),
        first_match(
            {"observed": is_observed, "interpolated": is_short_gap}, "missing"
        ).alias("origin"),
    )


def assign_overlapping_blocks(
    readings: DataFrame, margin_hours: int, block_hours: int = 168
) -> DataFrame:
    """Add each row's timestamp as ``micros`` and assign a time ``block`` for partitioning bounded windows.

    Rows near a block boundary are replicated into the adjacent block with ``at_home`` false. A window over one
    block thus covers ``margin_hours`` on both sides of every ``at_home`` row, so a long series can span many tasks.
    """
    block_micros = max(block_hours, 2 * margin_hours) * HOUR_MICROS
    margin_micros = margin_hours * HOUR_MICROS
    blocks_sql = f"sequence((micros - {margin_micros}) div {block_micros}, (micros + {margin_micros}) div {block_micros})"
    return (
        readings.withColumn("micros", step_number("obs_ts_utc", MICROSECOND))
        .withColumn("block", F.explode(F.expr(blocks_sql)))
        .withColumn("at_home", F.expr(f"block = micros div {block_micros}"))
    )


def compute_quality_flags(
    hourly: DataFrame, spike_c: float = 10.05, stuck_hours: int = 6
) -> DataFrame:
    """Return one row per reading and triggered quality flag.

    - ``out_of_range``: outside ``VALID_RANGES``.
    - ``spike``: a temperature more than ``spike_c`` above, or below, both the readings an hour before and after.
    - ``stuck``: part of a run of at least ``stuck_hours`` consecutive identical temperatures, an hour apart.
    """
    compute_flags = partial(
        _compute_quality_flags, spike_c=spike_c, stuck_hours=stuck_hours
    )
    return by_key(
        hourly, ["location_name"], compute_flags, partial(compute_flags, busy=True)
    )


def _prepare_series_window(deduplicated: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the readings with the previous temperature's time as ``before``, and a window with the same ordering."""
    window = Window.partitionBy("location_name").orderBy("micros")
    temp_micros = F.when(F.col("temp_c").isNotNull(), F.col("micros"))
    prev_temp_micros = F.max(temp_micros).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicated.withColumns({"before": prev_temp_micros, "at_home": F.lit(True)}),
        window,
    )


def _prepare_block_window(
    deduplicated: DataFrame, margin_hours: int
) -> tuple[DataFrame, WindowSpec]:
    """Like ``_prepare_series_window`` for skewed locations; ``before`` is set only if it is whole hours earlier.

    A window partition holds only readings whole hours apart. Each hour's first and last times reveal any in between.
    """
    window = Window.partitionBy("location_name", "block", "past_the_hour").orderBy(
        "micros"
    )
    temp_micros = F.when(F.col("temp_c").isNotNull(), F.col("micros"))
    hour_bounds = {"first": F.min(temp_micros), "last": F.max(temp_micros)}
    with_bounds = with_group_aggregates(
        _with_hour_number(deduplicated),
        ["location_name", "hour"],
        hour_bounds,
        busy=True,
    )
    readings = assign_overlapping_blocks(with_bounds, margin_hours).withColumn(
        "past_the_hour", F.pmod("micros", HOUR_MICROS)
    )
    return (
        readings.withColumn(
            "before", F.when(temp_micros == F.col("first"), F.lag("last").over(window))
        ),
        window,
    )


def _compute_quality_flags(
    hourly: DataFrame, spike_c: float, stuck_hours: int, busy: bool = False
) -> DataFrame:
    """Compute all flags with one sort order, since each extra sort would buffer another copy of a task's rows."""
    temp, micros = F.col("temp_c"), F.col("micros")
    with_micros = hourly.withColumn("micros", step_number("obs_ts_utc", MICROSECOND))
    deduplicated = get_latest_values(
        with_micros, ["location_name", "micros", "obs_ts_utc"], MEASURES
    )
    series, window = (
        _prepare_block_window(deduplicated, stuck_hours)
        if busy
        else _prepare_series_window(deduplicated)
    )

    def get_temp_at_offset(hours: int) -> Column:
        return F.max(temp).over(
            window.rangeBetween(hours * HOUR_MICROS, hours * HOUR_MICROS)
        )

    min_run_micros = max(stuck_hours - 1, 0) * HOUR_MICROS
    is_repeat = (F.col("before") == micros - HOUR_MICROS) & (
        get_temp_at_offset(-1) == temp
    )
    readings = (
        series.withColumns(
            {
                "rise": temp - get_temp_at_offset(-1),
                "fall": temp - get_temp_at_offset(1),
                "repeats": is_repeat,
            }
        )
        .withColumn("timed", F.when(temp.isNotNull(), micros))
        .withColumn(
            "run_start",
            F.max(F.when(~F.col("repeats").eqNullSafe(True), F.col("timed"))).over(
                window
            ),
        )
        .withColumn(
            "stuck_at",
            F.when(micros - F.col("run_start") >= min_run_micros, F.col("timed")),
        )
        .withColumn(
            "stuck",
            F.coalesce("stuck_at", next_non_null("stuck_at", window)) - F.col("timed")
            <= min_run_micros,
        )
        .filter("at_home")
    )

    is_spike = F.expr(
        f"(rise > {spike_c}D AND fall > {spike_c}D) OR (rise < -{spike_c}D AND fall < -{spike_c}D)"
    )
    rules = [
        *[(measure, "out_of_range", is_out_of_range(measure)) for measure in MEASURES],
        ("temp_c", "spike", is_spike),
        ("temp_c", "stuck", F.col("stuck")),
    ]
    stack_args = [
        arg
        for measure, flag, condition in rules
        for arg in (F.lit(measure), F.lit(flag), F.col(measure), condition)
    ]
    return (
        readings.select(
            *HOUR_KEY,
            F.stack(F.lit(len(rules)), *stack_args).alias(
                "measure", "flag", "reading", "earned"
            ),
        )
        .filter("earned")
        .drop("earned")
    )


@per_location
def rain_events(hourly: DataFrame, longest_pause: timedelta = 6 * HOUR) -> DataFrame:
    """Sessionize each location's rainy readings into events, splitting on gaps longer than ``longest_pause``."""

    def merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
        return (
            intervals.withColumn("part", group_key)
            .groupBy("location_name", "part")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("wet_readings").alias("wet_readings"),
                F.sum("total_mm").alias("total_mm"),
                F.max("peak_mm").alias("peak_mm"),
            )
            .drop("part")
        )

    wet_readings = (
        get_latest_value(hourly, HOUR_KEY, "precip_mm")
        .filter(F.col("precip_mm") > 0)
        .selectExpr(
            "location_name",
            "obs_ts_utc AS start_ts",
            "obs_ts_utc AS end_ts",
            "1 AS wet_readings",
            "precip_mm AS total_mm",
            "precip_mm AS peak_mm",
        )
    )
    # Readings in a time bucket of length ``longest_pause`` always share an event, so only the buckets need sorting.
    buckets = merge_intervals(wet_readings, step_number("start_ts", longest_pause))
    window = Window.partitionBy("location_name").orderBy("start_ts")
    is_new_event = F.col("start_ts") - F.lag("end_ts").over(window) > interval(
        longest_pause
    )
    return merge_intervals(
        buckets.withColumn("after_pause", is_new_event),
        F.count_if("after_pause").over(window),
    )
