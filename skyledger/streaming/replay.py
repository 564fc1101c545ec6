"""Backfill a streaming job's tables by replaying stored input tables through it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import SECOND, step_number
from skyledger.session import side_by_side
from skyledger.sources.folders import Folder
from skyledger.sources.inputs import read_input
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.catalog import JOB_INPUTS, Job, build_inbox_writer

# Arrival timestamp column of each input table.
ARRIVAL_TIME_COLUMNS = {
    "landed_payloads": "fetched_ts_utc",
    "raw_payloads": "ingest_ts_utc",
    "hourly_obs": "load_ts_utc",
    "forecasts": "load_ts_utc",
}


def replay(
    job: Job, warehouse: Warehouse, data_dir: str, inbox: str, deliveries: int = 3
) -> None:
    """Replay the job's input tables from ``data_dir`` into its inbox as ``deliveries`` batches, in arrival order.

    After each batch the job resumes from its checkpoint, processes the new data and stops, just like a
    scheduled run. It can then continue with any data that later arrives in the inbox.
    """
    spark = warehouse.spark
    folder = Folder(spark, inbox)
    replay_id = f"replay-{uuid.uuid4().hex}"
    with side_by_side(spark) as submit:
        for name in JOB_INPUTS[job]:
            rows = read_input(spark, data_dir, name)
            submit(
                _write_replay_batches,
                rows,
                ARRIVAL_TIME_COLUMNS[name],
                deliveries,
                folder.path(f"{replay_id}/{name}"),
            )

    writer = build_inbox_writer(job, warehouse, inbox)
    for batch_index in range(deliveries):
        for name in JOB_INPUTS[job]:
            if folder.exists(
                staging_path := f"{replay_id}/{name}/delivery={batch_index}"
            ):
                folder.publish(staging_path, f"{name}/{replay_id}-{batch_index}")
        writer.trigger(availableNow=True).start().awaitTermination()


def _write_replay_batches(
    rows: DataFrame, arrival: str, deliveries: int, path: str
) -> None:
    """Write rows partitioned into equal arrival-time intervals. Null arrival times go in the last batch."""
    arrival_second = step_number(arrival, SECOND)
    first, last = rows.select(
        step_number(F.min(arrival), SECOND), step_number(F.max(arrival), SECOND)
    ).first()
    bucket = (
        F.floor((arrival_second - first) * deliveries / (last - first + 1))
        if first
        else F.lit(None)
    )
    rows.withColumn(
        "delivery", F.coalesce(bucket, F.lit(deliveries - 1))
    ).write.partitionBy("delivery").parquet(path)
