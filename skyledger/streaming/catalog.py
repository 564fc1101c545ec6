"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from skyledger.sources.folders import Folder
from skyledger.sources.inputs import stream_input
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import forecasts, observations, payloads

Job = Callable[..., DataStreamWriter]

# Input tables for each job, in argument order.
JOB_INPUTS: dict[Job, list[str]] = {
    payloads.merge_responses: ["landed_payloads"],
    payloads.unpack_payloads: ["raw_payloads"],
    payloads.alert_silences: ["raw_payloads"],
    observations.roll_up_days: ["hourly_obs"],
    observations.track_observations: ["hourly_obs"],
    observations.publish_sliding_kpis: ["hourly_obs"],
    observations.update_trends: ["hourly_obs", "forecasts"],
    forecasts.take_in_forecasts: ["forecasts"],
    forecasts.score_forecasts: ["forecasts", "hourly_obs"],
}

JOBS: dict[str, Job] = {job.__name__: job for job in JOB_INPUTS}


def build_inbox_writer(
    job: Job, warehouse: Warehouse, input_dir: str
) -> DataStreamWriter:
    """Build the job's writer, streaming each input from the Parquet files under ``<input_dir>/<input name>``."""
    for name in JOB_INPUTS[job]:
        Folder(warehouse.spark, input_dir).make(name)
    return job(
        *[
            stream_input(warehouse.spark, f"{input_dir}/{name}", name)
            for name in JOB_INPUTS[job]
        ],
        warehouse,
    )
