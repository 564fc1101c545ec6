"""Limit incremental processing to the locations and dates present in a batch.

Only existing rows for those *affected days* are shuffled and recomputed. Other rows in the same partitions are
copied, because Parquet files are immutable, and all remaining partitions are pruned.

This requires broadcasting the affected days. If there are too many, a join would shuffle every existing row just to
find the affected ones, so whole partitions are processed instead. Both strategies produce the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import date_of
from skyledger.operators.joins import with_group_aggregates
from skyledger.operators.skew import Operator, by_key, day_key
from skyledger.session import materialize
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

# Compact a log partition, dropping superseded rows, once it exceeds this many appends.
MOST_APPENDS = 24
MOST_BROADCAST_DAYS = 500_000


class AffectedDays:
    """The days in ``table`` affected by ``batch_df``. Its ``location_cols`` and ``time`` must be non-null."""

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        batch_df: DataFrame,
        location_cols: Sequence[str],
        time: str,
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._batch = batch_df
        self._place, self._time = location_cols, time
        self._days = materialize(
            batch_df.select(
                *location_cols, date_of(time).alias("touched_date")
            ).distinct()
        )
        self._partitions = table.partitions_of(
            self._days.withColumnRenamed("touched_date", time)
        )
        self._whole = self._days.count() > MOST_BROADCAST_DAYS

    def merge(self, settle: Operator) -> None:
        """Upsert the batch. ``settle`` selects the rows to keep from the union of existing and incoming rows."""
        existing_df = self._stored(self._table, self._time, "left_semi").withColumn(
            "arrived", F.lit(False)
        )
        combined_df = existing_df.unionByName(
            self._batch.withColumn("arrived", F.lit(True))
        )
        resolve = partial(self._settle_touched, settle=settle)
        self.rewrite(
            self._table,
            by_key(
                combined_df,
                day_key(self._place, self._time),
                resolve,
                partial(resolve, busy=True),
            ),
        )

    def log(self, settle: Operator) -> DataFrame:
        """Append the batch unchanged and return all logged rows for the days that ``rewrite`` replaces.

        ``settle`` compacts the log by dropping rows that no later batch can make relevant again.
        """
        self._warehouse.append(self._table, self._batch, self._partitions)
        append_counts = self._warehouse.write_counts(self._table)
        if to_compact := [
            partition
            for partition in self._partitions
            if append_counts[partition] > MOST_APPENDS
        ]:
            self._warehouse.replace(
                self._table,
                settle(self._warehouse.read(self._table, to_compact)),
                to_compact,
            )
        return self._stored(self._table, self._time, "left_semi")

    def rewrite(self, table: Table, rows: DataFrame, time: str | None = None) -> None:
        """Overwrite the affected days with ``rows``. ``table`` must be partitioned like the batch's, by ``time``."""
        unaffected_df = self._stored(table, time or self._time, "left_anti")
        self._warehouse.replace(
            table, unaffected_df.unionByName(rows), self._partitions
        )

    def _stored(self, table: Table, time: str, join_type: str) -> DataFrame:
        rows = self._warehouse.read(table, self._partitions)
        if self._whole:
            return rows.filter(F.lit(join_type == "left_semi"))
        dated_df = rows.withColumn("touched_date", date_of(time))
        return dated_df.join(
            F.broadcast(self._days), [*self._place, "touched_date"], join_type
        ).select(rows.columns)

    def _settle_touched(
        self, rows: DataFrame, settle: Operator, busy: bool = False
    ) -> DataFrame:
        """Apply ``settle`` to days with an incoming (``arrived``) row and pass other days through unchanged."""
        if not self._whole:
            return settle(rows.drop("arrived"))
        df = rows.withColumn("day", F.struct(*self._place, date_of(self._time)))
        df = with_group_aggregates(
            df, ["day"], {"touched": F.bool_or("arrived")}, busy
        ).drop("day", "arrived")
        return settle(df.filter("touched").drop("touched")).unionByName(
            df.filter("NOT touched").drop("touched")
        )
