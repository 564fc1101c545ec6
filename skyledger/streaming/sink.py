"""Exactly-once sink that writes micro-batches to the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.session import step_scope
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_exactly_once_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    apply_batch: Callable[[Warehouse, DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``apply_batch(warehouse, batch_df, load_id)`` in one transaction per micro-batch.

    The batch ID is committed atomically with the data. If the job fails before Spark records the batch as
    complete, the batch is replayed on restart, recognised by its ID and skipped. The checkpoint is stored in
    the warehouse because neither is valid without the other. Intermediate tables are released after each batch.
    """
    job_warehouse = warehouse.reopen()
    last_batch_key = f"{job}.last_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with step_scope(job_warehouse.spark), job_warehouse.transaction():
            if batch_id > job_warehouse.mark(last_batch_key, -1):
                log.info("%s: applying batch %d", job, batch_id)
                apply_batch(job_warehouse, batch_df, f"{job}-{batch_id}")
                job_warehouse.set_mark(last_batch_key, batch_id)
            else:
                log.info("%s: batch %d has been applied before", job, batch_id)

    return stream.writeStream.option(
        "checkpointLocation", job_warehouse.folder.path(f"_streams/{job}")
    ).foreachBatch(process_batch)
