"""Datasets for the dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.values import (
    all_not_null,
    is_finite,
    nan_to_null,
    drop_missing,
)
from skyledger.operators import marts
from skyledger.operators.joins import join_null_safe
from skyledger.operators.ranking import top_rows
from skyledger.operators.records import filter_date_range
from skyledger.operators.skew import by_key, get_grouping_columns
from skyledger.schemas import POINT
from skyledger.session import materialize

_QUESTION = [*POINT, "start_date", "end_date"]
_RANGES_PER_LANE = 256


def _temperature() -> Column:
    return F.coalesce("temp_c", "pred_temp_c")


def _compute_kpis(totals: DataFrame, *keys: str) -> DataFrame:
    return marts.with_means(totals).selectExpr(
        *keys,
        "obs_count",
        "avg_actual_temp AS avg_temp",
        "min_actual_temp AS min_temp",
        "max_actual_temp AS max_temp",
    )


def trend_series(trends: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Average the trends mart over all points per date. Moving averages still include dates before the range."""
    return (
        filter_date_range(trends, start, end)
        .groupBy("event_date")
        .agg(
            F.avg("avg_actual_temp").alias("avg_actual_temp"),
            F.avg("moving_avg_7d_actual").alias("moving_avg_7d_actual"),
            F.count("avg_actual_temp").alias("points"),
        )
    )


def range_series(summary: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Compute the min and max temperature and observation count per date from the summary mart or totals."""
    return (
        filter_date_range(summary, start, end)
        .groupBy("event_date")
        .agg(
            F.min("min_actual_temp").alias("min_actual_temp"),
            F.max("max_actual_temp").alias("max_actual_temp"),
            F.sum("obs_count").alias("obs_count"),
        )
    )


def summary_kpis(staged: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Return one row with the mean, minimum and maximum observed temperature in the date range."""
    totals = marts.aggregate_records(filter_date_range(staged, start, end), keys=[])
    return _compute_kpis(totals).select("avg_temp", "min_temp", "max_temp", "obs_count")


def sliding_kpis(
    records: DataFrame, length: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Compute KPIs per point over sliding windows, including the ``temp_sum`` and ``temp_count`` of each mean."""
    totals = marts.aggregate_records(
        records, [*POINT, F.window("event_ts_utc", length, slide)]
    )
    return _compute_kpis(
        totals,
        *POINT,
        "window.start AS window_start",
        "window.end AS window_end",
        "temp_sum",
        "temp_count",
    )


def add_sliding_kpis(parts: DataFrame) -> DataFrame:
    """Merge partial ``sliding_kpis`` aggregates that cover disjoint records of the same point and window."""
    return parts.groupBy(
        get_grouping_columns(parts, *POINT, "window_start", "window_end")
    ).agg(
        *(F.sum(name).alias(name) for name in ("temp_sum", "temp_count", "obs_count")),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    )


def compute_filter_kpis(filters: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute KPIs for each dashboard filter. A null date bound or coordinate acts as a wildcard.

    Daily totals are pre-aggregated for each combination of wildcard coordinates, and identical filters are
    evaluated once. Each filter therefore joins to at most one row per date, even if it selects all points.
    """
    filters = nan_to_null(filters)
    matches = join_matching_days(
        filters, marts.sum_totals(_group_by_filter_scopes(totals))
    )
    kpis = _compute_kpis(marts.sum_totals(matches.groupBy(*_QUESTION)), *_QUESTION)
    return join_null_safe(filters, kpis, _QUESTION, "left").selectExpr(
        "filter_id",
        "coalesce(obs_count, 0) AS obs_count",
        "avg_temp",
        "min_temp",
        "max_temp",
    )


def compute_filter_series(
    filters: DataFrame, summary: DataFrame, trends: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return one row per filter and matching mart date, plus an overall row per filter with a null date.

    Daily means weight points equally, while the overall mean weights observations equally. The marts do not
    record how many observations had a temperature, so the overall mean is computed from the staged records.
    """
    observations_by_day = staged.filter("temp_c IS NOT NULL").groupBy(*marts.DAY_KEY)
    sources = [
        summary.drop("avg_forecast_temp", "forecast_count"),
        trends.select(*marts.DAY_KEY, "moving_avg_7d_actual"),
        observations_by_day.agg(
            F.sum("temp_c").alias("temp_sum"), F.count("*").alias("temp_count")
        ),
    ]
    shared_aggs = [
        F.min("min_actual_temp").alias("min_actual_temp"),
        F.max("max_actual_temp").alias("max_actual_temp"),
        F.sum("obs_count").alias("obs_count"),
    ]
    daily_stats = _group_by_filter_scopes(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    ).agg(
        *(
            F.avg(name).alias(name)
            for name in ("avg_actual_temp", "moving_avg_7d_actual")
        ),
        *(F.sum(name).alias(name) for name in ("temp_sum", "temp_count")),
        *shared_aggs,
    )
    filters = nan_to_null(filters)
    matches = materialize(join_matching_days(filters, daily_stats))
    overall_stats = matches.groupBy(*_QUESTION).agg(
        F.expr("sum(temp_sum) / sum(temp_count) AS avg_actual_temp"), *shared_aggs
    )
    overall_stats = join_null_safe(filters, overall_stats, _QUESTION, "left").fillna(
        0, "obs_count"
    )
    combined = join_null_safe(filters, matches, _QUESTION).unionByName(
        overall_stats, allowMissingColumns=True
    )
    temp_cols = [
        "avg_actual_temp",
        "moving_avg_7d_actual",
        "min_actual_temp",
        "max_actual_temp",
    ]
    return combined.select("filter_id", "event_date", *temp_cols, "obs_count")


def join_matching_days(filters: DataFrame, days: DataFrame) -> DataFrame:
    """Join each distinct filter to the ``days`` that match its coordinates and date range.

    To avoid skew, the join is salted with ``lane`` for coordinates that have many distinct date ranges,
    such as the all-null wildcard.
    """
    distinct_filters = filters.select(_QUESTION).distinct()
    salt_counts = distinct_filters.groupBy(*POINT).agg(
        F.ceil(F.count("*") / _RANGES_PER_LANE).alias("lanes")
    )
    salted_filters = join_null_safe(distinct_filters, salt_counts, POINT).withColumn(
        "lane", F.pmod(F.xxhash64(*_QUESTION), "lanes")
    )
    replicated_days = join_null_safe(days, salt_counts, POINT).withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    return join_null_safe(
        salted_filters.drop("lanes"), replicated_days.drop("lanes"), [*POINT, "lane"]
    ).filter(
        "event_date BETWEEN coalesce(start_date, event_date) AND coalesce(end_date, event_date)"
    )


def _group_by_filter_scopes(rows: DataFrame) -> GroupedData:
    """Group by date and each combination of exact and wildcard (null) coordinates, dropping null dates."""
    scopes = F.expr(
        """inline(array_distinct(array(
            named_struct('lat', lat, 'lon', lon), named_struct('lat', lat, 'lon', NULL),
            named_struct('lat', NULL, 'lon', lon), named_struct('lat', NULL, 'lon', NULL))))"""
    )
    dated_rows = rows.filter(F.col("event_date").isNotNull())
    return dated_rows.select(
        scopes, *[name for name in rows.columns if name not in POINT]
    ).groupBy(*marts.DAY_KEY)


def temp_distribution(records: DataFrame, bin_width: float = 2.0) -> DataFrame:
    """Build a temperature histogram per point and record type, with relative and cumulative frequencies."""
    # Avoid ``floor``: it returns a long, which extreme readings would overflow.
    scaled_temp = _temperature() / bin_width
    bin_low = (
        F.rint(scaled_temp) - (F.rint(scaled_temp) > scaled_temp).cast("double")
    ) * bin_width
    series_window = Window.partitionBy(*POINT, "record_type").orderBy("bin_low")
    total_readings = F.sum("readings").over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        records.filter(is_finite(_temperature()) & is_finite("lat") & is_finite("lon"))
        .groupBy(*POINT, "record_type", bin_low.alias("bin_low"))
        .agg(F.count("*").alias("readings"))
        .withColumns(
            {
                "share": F.col("readings") / total_readings,
                "cumulative_share": F.sum("readings").over(series_window)
                / total_readings,
            }
        )
    )


def temp_quantiles(staged: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per date and record type.

    The relative rank error is about 1 / ``accuracy``.
    """
    quantiles = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        staged.withColumn("value", _temperature())
        .filter(all_not_null("event_date", "value"))
        .groupBy("event_date", "record_type")
        .agg(F.count("*").alias("readings"), quantiles.alias("at"))
        .selectExpr(
            "event_date",
            "record_type",
            "readings",
            "at[0] AS p05",
            "at[1] AS p50",
            "at[2] AS p95",
        )
    )


def preview_sample(hourly: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Draw a deterministic uniform sample of up to ``size`` observations per point, with sampling weights.

    Each row gets a hash-based exponential sort key, and the rows with the smallest keys are selected.
    Duplicate rows need independent keys, but only their ``size`` smallest can be selected, so those are
    generated directly: among ``n`` exponential variates, the gap between the k-th order statistic and the
    next is also exponential, with rate ``n - k``.
    """
    sample_cols = [*POINT, "obs_ts_utc", "temp_c"]

    def add_exponential_gap(acc: Column, draw_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*sample_cols, draw_index, F.lit(seed)), 11)
            + 1
        ) / 2.0**53
        return acc - F.log(uniform) / (F.col("copies") - draw_index)

    def draw_sample(rows: DataFrame) -> DataFrame:
        candidates = (
            rows.groupBy(get_grouping_columns(rows, *sample_cols))
            .agg(F.count("*").alias("copies"))
            .withColumn(
                "copy",
                F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1)),
            )
            .withColumn(
                "waited",
                F.aggregate(
                    F.sequence(F.lit(0), "copy"), F.lit(0.0), add_exponential_gap
                ),
            )
        )
        return top_rows(candidates, POINT, ["waited"], size)

    observations = drop_missing(hourly.select(sample_cols), *sample_cols)
    weights = observations.groupBy(*POINT).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return (
        by_key(observations, POINT, draw_sample)
        .join(weights, POINT)
        .select(*sample_cols, "weight")
    )


def build_temperature_map(
    totals: DataFrame, tile_degrees: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Compute daily mean temperatures for square tiles of several sizes, keyed by their south-west corner.

    Each one-degree cell averages its points' daily means, and each tile weights its cells by area. This
    prevents a high-volume point or a dense cluster of points from dominating a tile.
    """
    cells = (
        marts.with_means(totals)
        .filter(has_valid_coordinates() & all_not_null("event_date", "avg_actual_temp"))
        .withColumns(
            {
                "south": F.least(F.floor("lat"), F.lit(89)),
                "west": (F.floor("lon") + 180) % 360 - 180,
            }
        )
        .groupBy("event_date", "south", "west")
        .agg(F.count("*").alias("points"), F.avg("avg_actual_temp").alias("mean"))
        .withColumn("area", F.cos(F.radians(F.col("south") + 0.5)))
    )
    tile_corner = [
        F.expr(f"{side} - pmod({side}, tile_degrees) AS {side}")
        for side in ("south", "west")
    ]
    return (
        cells.withColumn("tile_degrees", F.explode(F.lit(list(tile_degrees))))
        .groupBy("event_date", "tile_degrees", *tile_corner)
        .agg(
            F.sum("points").alias("points"),
            F.expr("sum(mean * area) / sum(area) AS avg_temp"),
        )
    )
