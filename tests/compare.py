"""Helpers for comparing results regardless of row order and running the reference SQL queries."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.sources.inputs import INPUT_SCHEMAS, input_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by quantised floats, offset so that round values avoid bucket boundaries."""
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.floor(pc.add(pc.multiply(column, 1e6), 0.3819)) for column in float_columns
    ]
    names = [str(i) for i in range(len(sort_keys))]
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys, names), [(name, "ascending") for name in names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def read_input_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(input_path(data_dir, name))


def count_files_read(df) -> int:
    """Return the number of files scanned. The plan must have a single scan and no shuffles."""
    df = df.select("*")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )
