"""Tests that the separate code path for hot keys returns the same rows without sending them all to one task."""

import random
from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import skew
from skyledger.operators.joins import lookup_join
from skyledger.operators.ordered import GroupOrder
from skyledger.schemas import LONG, DOUBLE, columns
from skyledger.session import create_local_df
from tests.rows import values

NUM_ROWS = 30_000


@pytest.fixture
def lopsided(spark, settings):
    """Return a skewed DataFrame: key 0 has a third of the rows, null has a tenth, and all other keys are unique."""
    settings({skew.BUSY_KEY_ROWS: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_expr = "CASE WHEN id % 3 = 0 THEN 0D WHEN id % 20 > 2 THEN id END AS key"
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(key_expr, "id")


def max_hot_key_rows_per_task(df) -> int:
    """Return the maximum number of rows with key 0 in any one partition."""
    by_partition = (
        df.withColumn("task", F.spark_partition_id()).filter("key = 0").groupBy("task")
    )
    return max(values(by_partition.count(), "count"))


def test_detects_hot_keys_including_null_and_preserves_row_count(lopsided):
    non_skewed_df, skewed_df = skew.detect_skewed_keys(lopsided, ["key"]).split(
        lopsided
    )
    assert values(skewed_df.select("key").distinct(), "key") == [None, 0]
    assert non_skewed_df.count() + skewed_df.count() == NUM_ROWS
    assert not skew.detect_skewed_keys(lopsided, ["id"])


def test_all_keys_are_treated_as_hot_when_too_many_to_list(lopsided, settings):
    settings({skew.BUSY_KEY_ROWS: "1"})
    skewed_keys = skew.detect_skewed_keys(lopsided, ["id"])
    assert not skewed_keys.are_few
    assert [split_df.count() for split_df in skewed_keys.split(lopsided)] == [
        0,
        NUM_ROWS,
    ]


def test_positive_and_negative_zero_group_as_one_key(spark):
    zeros_df = create_local_df(spark, [(0.0,), (-0.0,)] * 9, columns(key=DOUBLE))
    counts_df = skew.by_key(
        zeros_df,
        ["key"],
        lambda df: df.groupBy(skew.get_grouping_columns(df, "key")).count(),
    )
    assert values(counts_df) == [(0, 18)]


@pytest.mark.parametrize("busy_rows", ["1", "1000", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_standard_join(spark, lopsided, settings, how, busy_rows):
    settings({skew.BUSY_KEY_ROWS: busy_rows})
    lookup_df = spark.range(-1, 500).selectExpr(
        "DOUBLE(nullif(id, -1)) AS key", "id * 2 AS found"
    )
    assert values(lookup_join(lopsided, lookup_df, ["key"], how)) == values(
        lopsided.join(lookup_df, "key", how)
    )


def test_lookup_join_keeps_hot_key_spread_across_partitions(spark, lopsided):
    lookup_df = spark.range(500).selectExpr("DOUBLE(id) AS key")
    assert max_hot_key_rows_per_task(lopsided.join(lookup_df, "key")) == NUM_ROWS / 3
    assert (
        max_hot_key_rows_per_task(lookup_join(lopsided, lookup_df, ["key"]))
        < NUM_ROWS / 20
    )


def test_window_over_hot_key_runs_in_multiple_tasks(lopsided, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order = GroupOrder(["key"], ["id"])
    numbered_df = order.scan(
        lopsided,
        DataFrame.distinct,
        lambda df: order.with_earlier_sum(df, "place", F.lit(1)),
    )
    assert max_hot_key_rows_per_task(numbered_df.filter("place >= 0")) < NUM_ROWS / 6
    assert numbered_df.filter("key = 0 AND place * 3 = id").count() == NUM_ROWS / 3


@pytest.mark.parametrize("busy_rows", ["1", "20", "1000000"])
def test_windows_match_python_reference_at_any_skew_threshold(
    spark, settings, busy_rows
):
    settings({skew.BUSY_KEY_ROWS: busy_rows})
    choice = random.Random(0).choice
    input_rows = [
        (
            choice([None, 1.5, 1.5, 1.5, float(time)]),
            time,
            choice([None] * 30 + [-time, time]),
        )
        for time in range(300)
    ]
    order = GroupOrder(["key"], ["time"])

    def add_window_columns(df):
        df = order.with_next(
            order.with_previous(df, "previous", F.col("time")), "next", F.col("time")
        )
        return order.with_earlier_sum(
            order.with_earlier_max(df, "max", F.col("value")), "sum", F.col("value")
        )

    expected = set()
    for _, group in groupby(
        sorted(input_rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group = list(group)
        times = [None, *[time for _, time, _ in group], None]
        for i, row in enumerate(group):
            preceding_values = [value for *_, value in group[:i] if value is not None]
            expected.add(
                (
                    *row,
                    times[i],
                    times[i + 2],
                    max(preceding_values, default=None),
                    sum(preceding_values),
                )
            )

    with_duplicates_df = create_local_df(
        spark, input_rows + input_rows[:50], columns(key=DOUBLE, time=LONG, value=LONG)
    )
    actual = values(
        order.scan(with_duplicates_df, DataFrame.distinct, add_window_columns)
    )
    assert len(actual) == len(input_rows) and set(actual) == expected
