"""Spatial analysis of weather data across neighbouring points and sites.

Rows are reduced to distinct points before computing distances, so a point with many rows adds no search cost.
Dense clusters are searched from a few representative points to avoid pairwise comparisons within a cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.times import date_of
from skyledger.functions.values import drop_missing
from skyledger.operators import proximity
from skyledger.operators.daily import DATE_KEY
from skyledger.operators.joins import lookup_join
from skyledger.operators.marts import DAY_KEY
from skyledger.operators.ordered import GroupOrder
from skyledger.operators.skew import detect_skewed_keys
from skyledger.schemas import POINT
from skyledger.session import materialize, read_step_tables, step_scope

_POINT_DATE_KEY = [*POINT, "obs_date"]


def _count_by_point(df: DataFrame, count_col: str) -> DataFrame:
    return materialize(
        df.filter(has_valid_coordinates())
        .groupBy(*POINT)
        .agg(F.count("*").alias(count_col))
    )


def match_forecast_points(
    forecasts_df: DataFrame, sites_df: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Return each forecast point with its forecast count and nearest site (null if none is within the radius)."""
    points_df = _count_by_point(forecasts_df, "forecast_count")
    return points_df.join(
        proximity.find_nearest_site(
            points_df, sites_df.filter(has_valid_coordinates()), radius_km
        ),
        POINT,
        "left",
    )


def cluster_points(records_df: DataFrame, link_km: float = 1.0) -> DataFrame:
    """Assign each point to a *place*: its single-linkage cluster at ``link_km``, identified by its minimum point."""
    points_df = materialize(
        proximity.label_connected_points(
            _count_by_point(records_df, "records"), link_km
        )
    )
    places_df = points_df.groupBy("chain").agg(
        F.min(F.struct(*POINT)).alias("least"),
        F.count("*").alias("place_points"),
        F.sum("records").alias("place_records"),
    )
    return lookup_join(points_df, places_df, ["chain"]).selectExpr(
        *POINT,
        "least.lat AS place_lat",
        "least.lon AS place_lon",
        "place_points",
        "place_records",
    )


def _find_neighbour_pairs(
    points_df: DataFrame, targets_df: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each distinct point with each distinct target within the radius, as ``near_lat`` and ``near_lon``."""
    pairs_df = proximity.within(
        points_df.select(POINT).distinct(),
        targets_df.select(POINT).distinct(),
        radius_km,
    )
    return pairs_df.selectExpr(*POINT, "near.lat AS near_lat", "near.lon AS near_lon")


def _as_neighbour(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"})


def compare_with_neighbours(
    hourly_df: DataFrame, radius_km: float = 30.0, min_neighbours: int = 3
) -> DataFrame:
    """Compare each point's daily mean temperature with the median of the other points within the radius.

    Neighbours are computed once for all dates. Points with the same representative share its median candidates.
    Each point derives a leave-one-out median by shifting past its own mean in the sorted candidates.
    """
    daily_df = materialize(
        drop_missing(hourly_df.filter(has_valid_coordinates()), "obs_ts_utc", "temp_c")
        .groupBy(date_of("obs_ts_utc").alias("event_date"), *POINT)
        .agg(F.avg("temp_c").alias("temp_mean"))
    )
    by_representative_df = proximity.with_representative_point(
        daily_df, radius_km
    ).select("event_date", "stand_in.*", F.struct(*POINT).alias("own"), "temp_mean")
    candidates_df = _get_median_candidates(
        materialize(_find_neighbour_pairs(by_representative_df, daily_df, radius_km)),
        daily_df,
    )

    def get_candidate_excluding_self(index: int) -> Column:
        return F.expr(
            f"IF(middle_{index} < temp_mean, middle_{index}, middle_{index + 1})"
        )

    neighbour_count = F.col("size") - 1
    raw_median = F.when(
        neighbour_count % 2 == 1, get_candidate_excluding_self(0)
    ).otherwise((get_candidate_excluding_self(0) + get_candidate_excluding_self(1)) / 2)
    median = F.when(neighbour_count >= min_neighbours, raw_median)
    return lookup_join(by_representative_df, candidates_df, DAY_KEY).select(
        "event_date",
        "own.*",
        "temp_mean",
        neighbour_count.alias("neighbours"),
        median.alias("neighbour_median"),
        (F.col("temp_mean") - median).alias("deviation"),
    )


def _get_median_candidates(pairs_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """For each point and date, count the nearby daily means and return the three starting at rank ``size div 2``."""
    order = GroupOrder(DAY_KEY, ["temp_mean", "near_lat", "near_lon"])
    median_offset = F.expr("lower + 1 - size div 2")

    def select_candidates(means_df: DataFrame) -> DataFrame:
        ranked_df = order.with_size(
            order.with_earlier_sum(means_df, "lower", F.lit(1)), "size"
        )
        candidate_aggs = [
            F.max(F.when(median_offset == i, F.col("temp_mean"))).alias(f"middle_{i}")
            for i in range(3)
        ]
        return order.groups(ranked_df, "size").agg(*candidate_aggs)

    neighbour_means_df = pairs_df.join(
        _as_neighbour(daily_df), ["near_lat", "near_lon"]
    )
    return order.scan(
        neighbour_means_df,
        lambda df: df,
        select_candidates,
        detect_skewed_keys(pairs_df, POINT),
    )


def fill_from_neighbours(
    sites_df: DataFrame, hourly_df: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Return each site's mean temperature for every observed date, imputing missing values from neighbours.

    ``fill_round`` is the hop count from a reporting site: 0 for an observed value, null if none is reachable.
    """
    sites_df = proximity.with_representative_point(
        sites_df.filter(has_valid_coordinates()), radius_km
    ).select("location_name", "stand_in.*")
    reported_df = materialize(
        drop_missing(hourly_df, "obs_ts_utc")
        .groupBy("location_name", date_of("obs_ts_utc").alias("obs_date"))
        .agg(F.avg("temp_c").alias("reported"))
    )
    observed_dates = reported_df.select(F.collect_set("obs_date")).scalar()
    site_days_df = sites_df.withColumn("obs_date", F.explode(observed_dates)).join(
        reported_df, DATE_KEY, "left"
    )

    # Sites with the same representative have the same neighbours, so aggregate them and weight by site count.
    point_days_df = materialize(
        site_days_df.groupBy(*_POINT_DATE_KEY).agg(
            F.avg("reported").alias("value"),
            F.count("reported").alias("weight"),
            F.count_if(F.col("reported").isNull()).alias("empty_sites"),
        )
    )
    estimates_df = _propagate_values(
        point_days_df, _find_neighbour_pairs(sites_df, sites_df, radius_km)
    )
    return site_days_df.join(estimates_df, _POINT_DATE_KEY, "left").selectExpr(
        *DATE_KEY,
        "coalesce(reported, value) AS temp_mean",
        "IF(reported IS NULL, step, 0) AS fill_round",
    )


def _propagate_values(point_days_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Propagate known values by breadth-first search, for all dates at once.

    A candidate point can only have been visited in the previous two steps, so each step works on
    frontiers rather than reading and rewriting the full visited set.
    """
    with step_scope(edges_df.sparkSession) as keep_result:
        edges_df = materialize(edges_df)
        missing_df = materialize(
            point_days_df.filter("empty_sites > 0").select(
                *_POINT_DATE_KEY, "empty_sites"
            )
        )
        # Most values are known, so the first step joins from the missing points. Later steps expand the frontier.
        known_df = _as_neighbour(
            point_days_df.filter("weight > 0").select(
                *_POINT_DATE_KEY, "value", "weight"
            )
        )
        candidates_df = missing_df.join(edges_df, POINT).join(
            known_df, ["near_lat", "near_lon", "obs_date"]
        )
        frontiers: list[DataFrame] = []
        while not frontiers or not frontiers[-1].isEmpty():
            for visited_df in frontiers[-2:]:
                candidates_df = candidates_df.join(
                    visited_df, _POINT_DATE_KEY, "left_anti"
                )
            frontier_df = candidates_df.groupBy(*_POINT_DATE_KEY).agg(
                F.expr("sum(value * weight) / sum(weight) AS value"),
                F.max("empty_sites").alias("weight"),
                F.lit(len(frontiers) + 1).alias("step"),
            )
            frontiers.append(materialize(frontier_df))
            candidates_df = (
                _as_neighbour(frontiers[-1])
                .join(edges_df, ["near_lat", "near_lon"])
                .join(missing_df, _POINT_DATE_KEY)
            )
        return keep_result(read_step_tables(frontiers).drop("weight"))
