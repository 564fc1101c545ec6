"""Score and rank hourly readings that are likely sensor faults.

Weather changes smoothly and its measures are correlated, while a fault changes one measure abruptly. Each
reading is therefore reduced to its *jump*: how far it lies outside the range of the readings an hour before and
after. The model consists of each location's covariance of the four jumps and its temperature repeat rate.

An hour's ``score``, in standard deviations, is the highest of the following ``symptom`` scores:

- ``jump``: the Mahalanobis distance of its four jumps,
- ``stuck``: how unlikely its run of identical temperatures is,
- ``impossible``: a fixed score for a physically impossible value, regardless of the jump size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.linalg import lower_triangle, whitening
from skyledger.functions.values import (
    clamp,
    first_match,
    is_finite,
    next_non_null,
    total,
)
from skyledger.operators.hourly import HOUR_KEY, current_hours
from skyledger.operators.series import (
    HOUR_MICROS,
    assign_overlapping_blocks,
    is_out_of_range,
)
from skyledger.operators.skew import per_location
from skyledger.schemas import LONG, MEASURES, DOUBLE, STRING, columns
from skyledger.session import materialize
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

# ``whitening`` transforms the jumps, ordered as in MEASURES, into uncorrelated values with unit variance.
MODEL = Table(
    "sensor_behaviour",
    columns(
        location_name=STRING,
        hours=LONG,
        whitening=ArrayType(ArrayType(DOUBLE)),
        repeat_share=DOUBLE,
    ),
)

# Wind and rain vary in proportion to their magnitude, so their jumps are computed on a logarithmic scale.
PROPORTIONAL = ["wind_speed_ms", "precip_mm"]
# Jumps of this size are normal at any location. Rain has the widest tolerance because showers start abruptly.
NOISE_FLOOR = {
    "temp_c": 0.3,
    "rel_humidity_pct": 2.0,
    "wind_speed_ms": 0.15,
    "precip_mm": 0.9,
}
IMPOSSIBLE_SCORE = 10.0

# The training data also contains faults, so fitting clamps each jump to this multiple of its noise floor.
_MAX_JUMP = 8
_PRIOR_REPEAT_SHARE = 0.1
_PRIOR_HOURS = 24
_SERIES_KEY = ["location_name", "past_the_hour"]


def _jump(name: str) -> Column:
    scale = F.asinh if name in PROPORTIONAL else F.col
    diff_prev = scale(name) - scale(f"{name}_before")
    diff_next = scale(name) - scale(f"{name}_after")
    is_spike = is_finite(diff_prev * diff_next) & (diff_prev * diff_next > 0)
    return (
        F.when(
            is_spike, F.signum(diff_prev) * F.least(F.abs(diff_prev), F.abs(diff_next))
        )
        .otherwise(0.0)
        .alias(f"{name}_jump")
    )


def features(hourly: DataFrame) -> DataFrame:
    """Return the hourly readings after corrections, with ``<measure>_jump`` and ``run_length`` columns.

    Only readings whole hours apart are compared, so a window holds one week of hours at any reporting frequency.
    Runs that cross weekly block boundaries are merged using one summary row per fragment.
    """
    fragment_key = [*_SERIES_KEY, "block", "run"]
    block_features = materialize(_compute_block_features(hourly))
    boundary_fragments = (
        block_features.filter("at_edge").select(*fragment_key, "run_length").distinct()
    )
    merged_run_id = F.count_if(F.col("run") > 0).over(
        Window.partitionBy(*_SERIES_KEY).orderBy("block", "run")
    )
    merged_run_length = F.sum("run_length").over(
        Window.partitionBy(*_SERIES_KEY, "whole_run")
    )
    merged_runs = boundary_fragments.withColumn("whole_run", merged_run_id).withColumn(
        "whole_length", merged_run_length
    )
    cross_block_runs = materialize(
        merged_runs.filter("whole_length > run_length").select(
            *fragment_key, "whole_length"
        )
    )
    return (
        block_features.join(cross_block_runs, fragment_key, "left")
        .withColumn("run_length", F.coalesce("whole_length", "run_length"))
        .drop("past_the_hour", "block", "run", "at_edge", "whole_length")
    )


@per_location
def _compute_block_features(hourly: DataFrame) -> DataFrame:
    """Compute jumps and number the runs within each block. Run 0 continues the previous block's last run.

    All steps share one sort order, since each additional sort would buffer another copy of a task's rows.
    """
    block_key = [*_SERIES_KEY, "block"]
    block_window = Window.partitionBy(*block_key).orderBy("micros")
    adjacent_values = {
        f"{name}_{side}": F.max(name).over(block_window.rangeBetween(offset, offset))
        for side, offset in {"before": -HOUR_MICROS, "after": HOUR_MICROS}.items()
        for name in MEASURES
    }
    readings = assign_overlapping_blocks(
        hourly.select(*HOUR_KEY, *MEASURES, "load_ts_utc"), margin_hours=1
    )
    readings = readings.withColumn("past_the_hour", F.pmod("micros", HOUR_MICROS))
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_bounds = {
        "run": F.count("start").over(block_window),
        "run_start": F.coalesce(F.max("start").over(block_window), F.lit(1)),
        "next_start": next_non_null("start", block_window),
        "block_end": F.count("*").over(full_window) + 1,
    }
    return (
        current_hours(readings, ["past_the_hour", "block", "micros"])
        .withColumns(adjacent_values)
        .filter("at_home")
        .withColumn("repeats", F.col("temp_c") == F.col("temp_c_before"))
        .withColumn(
            "start",
            F.when(
                ~F.col("repeats").eqNullSafe(True), F.row_number().over(block_window)
            ),
        )
        .withColumns(run_bounds)
        .withColumn(
            "run_length", F.coalesce("next_start", "block_end") - F.col("run_start")
        )
        .withColumn("at_edge", (F.col("run") == 0) | F.col("next_start").isNull())
        .select(
            *block_key,
            "obs_ts_utc",
            *MEASURES,
            "run",
            "at_edge",
            "repeats",
            "run_length",
            *map(_jump, MEASURES),
        )
    )


def fit(features_df: DataFrame) -> DataFrame:
    """Fit each location's whitening matrix and repeat rate from the output of ``features``."""
    jumps = {
        name: clamp(F.col(f"{name}_jump"), _MAX_JUMP * floor)
        for name, floor in NOISE_FLOOR.items()
    }

    def covariance(a: str, b: str) -> Column:
        return F.avg(jumps[a] * jumps[b]) + (NOISE_FLOOR[a] ** 2 if a == b else 0.0)

    smoothed_repeat_count = F.count_if("repeats") + _PRIOR_HOURS * _PRIOR_REPEAT_SHARE
    return (
        features_df.groupBy("location_name")
        .agg(
            F.count("*").alias("hours"),
            lower_triangle(MEASURES, covariance).alias("covariance"),
            (smoothed_repeat_count / (F.count("repeats") + _PRIOR_HOURS)).alias(
                "repeat_share"
            ),
        )
        .withColumn("whitening", whitening("covariance"))
        .drop("covariance")
    )


def _flatten_model(model: DataFrame) -> DataFrame:
    """Flatten the model into scalar columns, which are much cheaper to access per row than nested arrays."""
    weights = [
        f"whitening[{row}][{col}] AS weight_{row}_{col}"
        for row in range(len(MEASURES))
        for col in range(row + 1)
    ]
    return model.selectExpr(
        "location_name", "ln(repeat_share) AS log_repeat_share", *weights
    )


def _surprise(row: int, name: str) -> Column:
    """Return a measure's squared whitened jump: the component not explained by the preceding measures."""
    whitened = " + ".join(
        f"weight_{row}_{col} * {measure}_jump"
        for col, measure in enumerate(MEASURES[: row + 1])
    )
    return F.expr(f"pow(nvl({whitened}, {name}_jump / {NOISE_FLOOR[name]}D), 2)")


def predict(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``score``, ``symptom`` and ``suspect`` measure for each row from ``features``.

    Jumps at locations missing from the model are scored using only the noise floors.
    """
    squared_jumps = {
        f"{name}_surprise": _surprise(row, name) for row, name in enumerate(MEASURES)
    }
    out_of_range_measure = first_match(
        {name: is_out_of_range(name) for name in MEASURES}
    )
    scores = {
        "jump": F.sqrt(total(map(F.col, squared_jumps))),
        "stuck": F.expr(
            f"sqrt(2 * (1 - run_length) * nvl(log_repeat_share, ln({_PRIOR_REPEAT_SHARE})))"
        ),
        "impossible": F.when(out_of_range_measure.isNotNull(), IMPOSSIBLE_SCORE),
    }
    suspect_measure = (
        F.when(F.col("symptom") == "stuck", "temp_c")
        .when(F.col("symptom") == "impossible", out_of_range_measure)
        .otherwise(
            first_match(
                {
                    name: F.col(f"{name}_surprise") == F.greatest(*squared_jumps)
                    for name in MEASURES
                }
            )
        )
    )
    return (
        features_df.join(_flatten_model(model), "location_name", "left")
        .withColumns(squared_jumps)
        .withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .withColumn(
            "symptom",
            first_match(
                {symptom: F.col(symptom) == F.col("score") for symptom in scores}
            ),
        )
        .select(
            *HOUR_KEY, *MEASURES, "score", "symptom", suspect_measure.alias("suspect")
        )
    )


def train(warehouse: Warehouse, hourly: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Fit and store the model, and return each anomalous hour with its rank within its location as ``place``."""
    features_df = features(hourly)
    anomalies = predict(features_df, warehouse.replace(MODEL, fit(features_df))).filter(
        F.col("score") >= min_score
    )
    rank_window = Window.partitionBy("location_name").orderBy(
        F.desc("score"), "obs_ts_utc"
    )
    return anomalies.withColumn("place", F.row_number().over(rank_window))
