"""SCD Type 2 history of the final table: snapshots, point-in-time queries, auditing and compaction.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); it is *open* while ``valid_to`` is null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import (
    MICROSECOND,
    date_of,
    timestamp_ntz_literal,
    step_number,
)
from skyledger.functions.values import (
    all_not_null,
    first_match,
    nan_to_null,
    drop_missing,
)
from skyledger.operators.joins import join_null_safe, lookup_join
from skyledger.operators.ordered import GroupOrder
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.operators.records import OBSERVED
from skyledger.operators.skew import (
    detect_skewed_keys,
    by_key,
    day_key,
    get_grouping_columns,
)
from skyledger.schemas import POINT
from skyledger.session import materialize

KEY = ["event_ts_utc", *POINT, "record_type"]
VALUES = ["temp_c", "pred_temp_c"]
# Each rebuild resets the load time, so comparing it creates a new version of every retained row on each run.
VALUES_AND_LOAD_TIME = [*VALUES, "load_ts_utc"]
OBSERVATION_KEY = [*POINT, "obs_ts_utc"]

_NEVER = 2**63 - 1
# Columns that vary within a point and day. Kept adjacent so the rest of each shuffled row repeats as one block.
_VARYING = ["temp_c", "event_ts_utc", "pred_temp_c"]


def snapshot_key() -> Column:
    """Concatenate the key columns into one string, or return null if any of them is null."""
    return F.when(
        all_not_null(*KEY),
        F.concat_ws("-", *[F.col(name).cast("string") for name in KEY]),
    )


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Return keys that contain nulls or appear in multiple records, labelled with the type of problem."""
    problems = {
        "null_key": ~all_not_null(*KEY),
        "conflict": F.col("variants") > 1,
        "copies": F.col("row_count") > 1,
    }

    def count_per_key(rows: DataFrame) -> DataFrame:
        key_columns = get_grouping_columns(rows, *KEY)
        variant_counts = rows.groupBy(*key_columns, "temperature").count()
        return variant_counts.groupBy(*key_columns).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("variants")
        )

    return (
        by_key(
            records.select(*KEY, F.coalesce(*VALUES).alias("temperature")),
            KEY,
            count_per_key,
        )
        .withColumn("problem", first_match(problems))
        .filter(F.col("problem").isNotNull())
        .select(
            *KEY,
            snapshot_key().alias("snapshot_key"),
            "row_count",
            "variants",
            "problem",
        )
    )


def validate_snapshot_rows(final: DataFrame) -> DataFrame:
    """Drop exact duplicates and add a rejection ``reason`` for null or conflicting keys (null for valid rows)."""
    order = GroupOrder(KEY, VALUES_AND_LOAD_TIME)
    reasons = {"null_key": ~all_not_null(*KEY), "conflict": F.col("variants") > 1}
    distinct = order.scan(
        final,
        lambda rows: rows.distinct(),
        lambda rows: order.with_size(rows, "variants"),
    )
    return distinct.select(*schemas.FINAL.names, first_match(reasons).alias("reason"))


def build_snapshot(
    history: DataFrame,
    rows: DataFrame,
    run_ts: datetime,
    checked: Sequence[str],
    changes_only: bool = False,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Merge ``rows`` into the history and return it with any rejected rows. Only rejected rows have a ``reason``.

    Final-table rows are validated as in ``validate_snapshot_rows``. With ``changes_only``, the input is stacked
    records: each non-null key is deduplicated by latest issue time, then latest load time, then highest temperature,
    and keys missing from the input are closed. All other behaviour matches ``apply_snapshot``.

    Incoming rows and open versions are shuffled together once, by point and day, and each key is resolved within its
    partition. Only skewed days use the separate steps above, which reduce their rows before the join. Passing the
    daily ``summary`` of ``rows`` avoids an extra scan to detect those days and does not affect the result.
    """
    if changes_only:
        ranking = ["issued_ts_utc", "own_load_ts_utc", *VALUES]
        load_columns = {
            "own_load_ts_utc": F.col("load_ts_utc"),
            "load_ts_utc": timestamp_ntz_literal(run_ts),
        }
        incoming = (
            rows.filter(all_not_null(*KEY))
            .select(*schemas.FINAL.names, "issued_ts_utc")
            .withColumns(load_columns)
        )
    else:
        ranking = VALUES_AND_LOAD_TIME
        incoming = rows.select(schemas.FINAL.names)
    both = history.filter(_is_open()).unionByName(
        incoming.withColumn("arrived", F.lit(True)), allowMissingColumns=True
    )
    both = both.select(*both.drop(*_VARYING).columns, *_VARYING)
    options = {
        "run_ts": run_ts,
        "ranking": ranking,
        "checked": checked,
        "changes_only": changes_only,
    }
    strategies = [
        partial(strategy, **options)
        for strategy in (_apply_snapshot_with_window, _decide_in_steps)
    ]
    partition_keys = day_key(POINT, "event_ts_utc")
    skewed_keys = None
    if summary is not None:
        daily_counts = summary.selectExpr(
            *POINT, "event_date AS event_ts_utc", "obs_count + forecast_count AS copies"
        )
        skewed_keys = detect_skewed_keys(
            history.filter(_is_open()), partition_keys, daily_counts
        )
    merged = by_key(both, partition_keys, *strategies, skewed_keys)
    return history.filter(~_is_open()).unionByName(merged, allowMissingColumns=True)


def _apply_snapshot_with_window(
    both: DataFrame,
    run_ts: datetime,
    ranking: Sequence[str],
    checked: Sequence[str],
    changes_only: bool,
) -> DataFrame:
    """Merge using a window per key: open versions (null ``arrived``) sort first, the top-ranked incoming row last."""
    now = timestamp_ntz_literal(run_ts)
    values = _comparison_struct(checked)
    is_incoming = F.col("arrived").isNotNull()
    is_accepted = F.col("reason").isNull()
    ordered_window = Window.partitionBy(get_grouping_columns(both, *KEY)).orderBy(
        "arrived", *ranking
    )
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = is_incoming & F.lead("arrived").over(ordered_window).isNotNull()
    for name in [] if changes_only else ranking:
        is_duplicate &= F.lead(name).over(ordered_window).eqNullSafe(F.col(name))

    # The first windows read only plain columns. Spark would build a struct before the sort, doubling the row size.
    incoming_values = F.when(
        F.last("arrived").over(key_window),
        _comparison_struct(checked, lambda name: F.last(name).over(key_window)),
    )
    flagged = both.withColumns({"spare": is_duplicate, "seen": incoming_values})
    reason = first_match(
        {
            "null_key": ~all_not_null(*KEY),
            "conflict": F.count("arrived").over(key_window) > 1,
        }
    )
    is_outdated = F.coalesce(F.col("seen") != values, F.lit(changes_only))
    version_columns = {
        name: F.when(is_incoming & is_accepted, new).otherwise(F.col(name))
        for name, new in _new_version_columns(now).items()
    }
    return (
        flagged.filter("NOT spare")
        .withColumns(
            {
                "reason": reason,
                "known": F.bool_or(
                    ~is_incoming & values.eqNullSafe(F.col("seen"))
                ).over(key_window),
            }
        )
        .filter(~(is_incoming & is_accepted & F.col("known")))
        .withColumns(
            {
                **version_columns,
                "valid_to": F.when(~is_incoming & is_accepted & is_outdated, now),
            }
        )
        .select(
            *schemas.HISTORY.names, F.when(is_incoming, F.col("reason")).alias("reason")
        )
    )


def _decide_in_steps(
    both: DataFrame,
    run_ts: datetime,
    ranking: Sequence[str],
    checked: Sequence[str],
    changes_only: bool,
) -> DataFrame:
    incoming = both.filter("arrived")
    open_versions = both.filter("arrived IS NULL").select(schemas.HISTORY.names)
    if changes_only:
        validated = get_top_row_per_group(incoming, KEY, ranking).withColumn(
            "reason", F.lit(None).cast("string")
        )
    else:
        validated = validate_snapshot_rows(incoming.select(schemas.FINAL.names))
    validated = materialize(validated.select(*schemas.FINAL.names, "reason"))
    merged = apply_snapshot(
        open_versions,
        validated.filter("reason IS NULL").drop("reason"),
        run_ts,
        checked,
        changes_only,
    )
    return merged.unionByName(
        validated.filter("reason IS NOT NULL"), allowMissingColumns=True
    )


def apply_snapshot(
    history: DataFrame,
    source: DataFrame,
    run_ts: datetime,
    checked: Sequence[str] = VALUES_AND_LOAD_TIME,
    close_missing: bool = False,
) -> DataFrame:
    """Merge ``source``, which must have one row per key, into the history.

    An open version is closed if it differs from its source row in a ``checked`` column. A source row
    with no identical open version creates a new one. Keys missing from the source stay open unless
    ``close_missing`` is set. The merge is idempotent.
    """
    now = timestamp_ntz_literal(run_ts)
    values = _comparison_struct(checked)
    current = history.filter(_is_open())
    is_outdated = F.coalesce(F.col("seen") != values, F.lit(close_missing))
    updated_versions = (
        lookup_join(current, source.select(*KEY, values.alias("seen")), KEY, "left")
        .withColumn("valid_to", F.when(is_outdated, now))
        .drop("seen")
    )
    current_values = current.select(*KEY, values.alias("seen")).distinct()
    new_versions = join_null_safe(
        source.withColumn("seen", values), current_values, [*KEY, "seen"], "left_anti"
    ).drop("seen")
    existing_versions = history.filter(~_is_open()).unionByName(updated_versions)
    return existing_versions.unionByName(
        new_versions.withColumns(_new_version_columns(now)), allowMissingColumns=True
    )


def _is_open() -> Column:
    return (
        F.col("valid_to").isNull()
        & all_not_null(*KEY)
        & ~F.isnan("lat")
        & ~F.isnan("lon")
    )


def _comparison_struct(
    checked: Sequence[str], get_column: Callable[[str], Column] = F.col
) -> Column:
    """Build a struct of the ``checked`` columns for change detection, treating NaN as null."""
    fields = {
        name: (
            F.nanvl(get_column(name), F.lit(None))
            if name in VALUES
            else get_column(name)
        )
        for name in checked
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _new_version_columns(now: Column) -> dict[str, Column]:
    scd_id = F.md5(F.concat_ws("|", snapshot_key(), now.cast("string")))
    return {"scd_id": scd_id, "updated_at": now, "valid_from": now}


def _valid_at(ts: datetime) -> Column:
    return (F.col("valid_from") <= timestamp_ntz_literal(ts)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > timestamp_ntz_literal(ts))
    )


def as_of(history: DataFrame, ts: datetime) -> DataFrame:
    """Reconstruct the final table as of ``ts``. If versions overlap, use the latest."""
    return (
        drop_missing(history, *KEY)
        .filter(_valid_at(ts))
        .groupBy(*KEY)
        .agg(
            F.max(F.struct("valid_from", *VALUES)).alias("winner"),
            F.count("*").alias("valid_versions"),
        )
        .select(*KEY, "winner.*", "valid_versions")
        .select(
            "event_ts_utc",
            *POINT,
            *VALUES,
            "record_type",
            "valid_from",
            "valid_versions",
        )
    )


def find_restated_days(
    history: DataFrame, before: datetime, after: datetime
) -> DataFrame:
    """Return the dates and points whose observed temperatures differ as of ``before`` and ``after``."""

    def temperature_at(ts: datetime) -> Column:
        return F.max(F.when(_valid_at(ts), F.struct("valid_from", "temp_c")))["temp_c"]

    old, new = F.col("old"), F.col("new")
    return (
        drop_missing(history, *KEY)
        .filter(
            (F.col("record_type") == OBSERVED) & (_valid_at(before) | _valid_at(after))
        )
        .groupBy("event_ts_utc", *POINT)
        .agg(temperature_at(before).alias("old"), temperature_at(after).alias("new"))
        .groupBy(date_of("event_ts_utc").alias("event_date"), *POINT)
        .agg(
            F.count_if(old.isNull() & new.isNotNull()).alias("added"),
            F.count_if(old.isNotNull() & new.isNull()).alias("removed"),
            F.count_if(old != new).alias("changed"),
            F.avg(old).alias("mean_before"),
            F.avg(new).alias("mean_after"),
        )
        .filter("added + removed + changed > 0")
    )


def _distinct_periods(
    versions: DataFrame, order: GroupOrder, *aggregates: Column
) -> DataFrame:
    """Return each key's distinct validity periods, with numeric ``start`` and ``end`` and a row count in ``copies``."""
    return (
        order.groups(versions, "valid_from", "valid_to")
        .agg(F.count("*").alias("copies"), *aggregates)
        .withColumn("start", step_number("valid_from", MICROSECOND))
        .withColumn(
            "end", F.coalesce(step_number("valid_to", MICROSECOND), F.lit(_NEVER))
        )
        .withColumn("covers", F.col("end") > F.col("start"))
    )


def audit_history(history: DataFrame) -> DataFrame:
    """Return keys that contain nulls, lack exactly one open version, or have empty periods, overlaps or gaps."""
    order = GroupOrder(KEY, ["covers", "start", "end"])
    start, end, is_non_empty, max_prior_end = map(
        F.col, ["start", "end", "covers", "reach"]
    )
    overlaps = (
        (F.col("copies") > 1) | (start < max_prior_end) | (F.col("next_start") < end)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    def compute_audit_metrics(periods: DataFrame) -> DataFrame:
        periods = order.with_earlier_max(periods, "reach", F.when(is_non_empty, end))
        periods = order.with_next(periods, "next_start", start)
        return order.groups(periods).agg(
            F.sum("copies").alias("versions"),
            count_rows_where(F.col("valid_to").isNull()).alias("open_versions"),
            count_rows_where(~is_non_empty).alias("empty_periods"),
            count_rows_where(is_non_empty & overlaps).alias("overlapping"),
            F.count_if(is_non_empty & (start > max_prior_end)).alias("holes"),
        )

    metrics = order.scan(
        nan_to_null(history),
        lambda versions: _distinct_periods(versions, order),
        compute_audit_metrics,
    )
    return metrics.filter(
        ~all_not_null(*KEY)
        | F.expr("open_versions != 1 OR empty_periods + overlapping + holes > 0")
    )


def compact(history: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping versions with equal values, and drop versions with empty periods.

    A merged version keeps the ``scd_id`` and load time of the earliest one; ``versions`` counts the versions merged.
    """
    group_columns = [*KEY, *VALUES]
    order = GroupOrder(group_columns, ["start", "end"])
    earliest_version = F.min(
        F.struct("valid_from", "load_ts_utc", "updated_at", "scd_id")
    ).alias("origin")
    gap_flag = F.when(F.col("start") > F.col("reach"), 1).otherwise(0)

    def merge_periods(periods: DataFrame) -> DataFrame:
        periods = order.with_earlier_max(
            periods.filter("covers"), "reach", F.col("end")
        )
        periods = order.with_earlier_sum(periods, "earlier_breaks", gap_flag)
        return (
            order.groups(periods, (F.col("earlier_breaks") + gap_flag).alias("stretch"))
            .agg(
                F.min("origin").alias("origin"),
                F.max_by("valid_to", "end").alias("valid_to"),
                F.sum("copies").alias("versions"),
            )
            .select(*group_columns, "origin.*", "valid_to", "versions")
        )

    return order.scan(
        nan_to_null(history),
        lambda versions: _distinct_periods(versions, order, earliest_version),
        merge_periods,
    )


def observation_loads(observations: DataFrame) -> DataFrame:
    """Return the maximum temperature per point, time and load, or null if the load has no temperature."""
    load_key = get_grouping_columns(observations, *OBSERVATION_KEY, "load_ts_utc")
    return observations.groupBy(load_key).agg(F.max("temp_c").alias("temp_c"))


def build_observation_history(hourly: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per point and time, with a new version for each load that changes the temperature."""
    order = GroupOrder(
        OBSERVATION_KEY, ["load_ts_utc"], within=day_key(POINT, "obs_ts_utc")
    )
    reading = F.struct("temp_c")

    def build_versions(loads: DataFrame) -> DataFrame:
        changes = order.with_previous(loads, "before", reading).filter(
            ~reading.eqNullSafe(F.col("before"))
        )
        numbered = order.with_earlier_sum(changes, "earlier", F.lit(1))
        return order.with_next(numbered, "valid_to", F.col("load_ts_utc")).selectExpr(
            *OBSERVATION_KEY,
            "INT(earlier + 1) AS version",
            "temp_c",
            "load_ts_utc AS valid_from",
            "valid_to",
        )

    return order.scan(
        drop_missing(hourly, *OBSERVATION_KEY), observation_loads, build_versions
    )
