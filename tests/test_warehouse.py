"""Tests for atomic writes to warehouse tables."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from skyledger import EmptyLoadError, LoadError
from skyledger.plans.setup import create_tables, list_columns
from skyledger.sources.tables import DEFAULT_PARTITION, HOURLY, RAW, RAW_STAGE, by_day
from tests.rows import at, make_df, obs, raw, values

WEEK_ONE, WEEK_TWO = "2026-02-23", "2026-03-02"


@pytest.fixture
def three_weeks(spark):
    return make_df(spark, [obs(at(), 1.0), obs(at(days=1), 2.0), obs(None, 3.0)])


def read_temps(warehouse, *partitions):
    return values(warehouse.read(HOURLY, *partitions), "temp_c")


def test_table_can_be_overwritten_with_rows_derived_from_itself(warehouse, three_weeks):
    warehouse.replace(HOURLY, three_weeks)
    snapshot_df = warehouse.read(HOURLY)
    warehouse.replace(
        HOURLY, warehouse.read(HOURLY).withColumn("temp_c", F.col("temp_c") * 10)
    )
    assert read_temps(warehouse.reopen()) == [10, 20, 30]
    assert values(snapshot_df, "temp_c") == [1, 2, 3]


def test_rejected_and_failed_writes_preserve_existing_rows(warehouse, three_weeks):
    warehouse.replace(HOURLY, three_weeks)
    existing_df = warehouse.read(HOURLY)
    fails_on_one_row = F.when(F.col("temp_c") == 2, F.raise_error("boom")).otherwise(
        0.0
    )
    with pytest.raises(EmptyLoadError):
        warehouse.replace(HOURLY, existing_df.filter("temp_c > 9"), allow_empty=False)
    with pytest.raises(LoadError, match="hourly failed"):
        warehouse.replace(
            HOURLY, existing_df.withColumn("temp_c", fails_on_one_row), clustered=True
        )
    with pytest.raises(LoadError, match="temp_c"):
        warehouse.replace(HOURLY, existing_df.withColumn("temp_c", F.lit("warm")))
    with pytest.raises(LoadError, match="outside"):
        warehouse.replace(HOURLY, existing_df, [WEEK_ONE])
    with pytest.raises(LoadError, match="partitioned by"):
        warehouse.replace(
            dataclasses.replace(HOURLY, partition_by=by_day("obs_ts_utc")),
            existing_df,
            ["2026-03-01"],
        )
    assert (read_temps(warehouse), warehouse.version()) == ([1, 2, 3], 1)


def test_transaction_is_atomic_and_isolated(spark, warehouse, three_weeks):
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        warehouse.replace(HOURLY, three_weeks)
        warehouse.set_mark("step", 1)
        assert read_temps(warehouse) == [1, 2, 3]
        assert read_temps(warehouse.reopen()) == []
        raise ZeroDivisionError
    assert (read_temps(warehouse), warehouse.mark("step"), warehouse.version()) == (
        [],
        None,
        0,
    )

    with warehouse.transaction():
        warehouse.replace(HOURLY, three_weeks)
        warehouse.set_mark("step", 2)
    assert (
        read_temps(warehouse),
        warehouse.reopen().mark("step"),
        warehouse.version(),
    ) == ([1, 2, 3], 2, 1)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, three_weeks):
    files_before = set(warehouse.replace(HOURLY, three_weeks).inputFiles())
    warehouse.upsert(
        HOURLY,
        make_df(spark, [obs(at(days=2), 4.0)]),
        lambda existing_df, new_df: existing_df.union(new_df),
    )
    (replaced_file,) = files_before - set(warehouse.read(HOURLY).inputFiles())
    assert f"part={WEEK_TWO}" in replaced_file
    assert read_temps(warehouse) == [1, 2, 3, 4]
    assert read_temps(warehouse, [WEEK_ONE, DEFAULT_PARTITION]) == [1, 3]


def test_external_files_are_read_until_their_partition_is_overwritten(
    spark, warehouse, three_weeks, tmp_path
):
    external_path = str(tmp_path / "outside")
    three_weeks.write.parquet(external_path)
    warehouse.adopt(HOURLY, external_path)
    assert read_temps(warehouse, [DEFAULT_PARTITION]) == [3]
    warehouse.replace(
        HOURLY, make_df(spark, [obs(at(), 9.0)]), [WEEK_ONE, DEFAULT_PARTITION]
    )
    assert read_temps(warehouse) == [2, 9]
    assert read_temps(warehouse, [WEEK_ONE, DEFAULT_PARTITION]) == [9]
    assert values(spark.read.parquet(external_path), "temp_c") == [1, 2, 3]


def test_concurrent_writes_to_different_tables_both_commit(warehouse, three_weeks):
    other_warehouse = warehouse.reopen()
    with warehouse.transaction():
        warehouse.replace(HOURLY, three_weeks)
        other_warehouse.create(RAW)
    assert [table.name for table in other_warehouse.tables()] == ["hourly", "raw"]


def test_concurrent_writes_to_different_partitions_both_commit(
    spark, warehouse, three_weeks
):
    warehouse.replace(HOURLY, three_weeks)
    with warehouse.transaction():
        warehouse.replace(HOURLY, make_df(spark, [obs(at(), 10.0)]), [WEEK_ONE])
        warehouse.reopen().replace(
            HOURLY, make_df(spark, [obs(at(days=1), 20.0)]), [WEEK_TWO]
        )
        assert read_temps(warehouse) == [2, 3, 10]
    assert read_temps(warehouse) == [3, 10, 20]


def test_concurrent_appends_to_same_partition_both_commit(spark, warehouse):
    with warehouse.transaction():
        warehouse.append(HOURLY, make_df(spark, [obs(at(), 1.0)]), [WEEK_ONE])
        warehouse.reopen().append(HOURLY, make_df(spark, [obs(at(), 2.0)]), [WEEK_ONE])
    assert read_temps(warehouse) == [1, 2]


def test_rerunning_setup_truncates_main_tables_but_not_staging(spark, warehouse):
    create_tables(warehouse)
    columns_before = values(list_columns(warehouse))
    for table in (RAW, RAW_STAGE):
        warehouse.replace(table, make_df(spark, [raw()]))
    create_tables(warehouse)
    assert (warehouse.read(RAW).count(), warehouse.read(RAW_STAGE).count()) == (0, 1)
    assert values(list_columns(warehouse)) == columns_before


def test_append_adds_rows_without_rewriting_existing_files(
    spark, warehouse, three_weeks, tmp_path
):
    files_before = set(warehouse.replace(HOURLY, three_weeks).inputFiles())
    warehouse.append(HOURLY, make_df(spark, [obs(at(), 4.0)]), [WEEK_ONE])
    assert files_before < set(warehouse.read(HOURLY).inputFiles())
    assert (
        read_temps(warehouse, [WEEK_ONE]),
        warehouse.write_counts(HOURLY)[WEEK_ONE],
    ) == ([1, 4], 2)

    warehouse.adopt(HOURLY, str(tmp_path / "outside"))
    with pytest.raises(LoadError, match="adopted"):
        warehouse.append(HOURLY, three_weeks, [WEEK_ONE])
