"""Record and read holdout evaluation metrics for each stored model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import DOUBLE, STRING, columns
from skyledger.session import create_local_df
from skyledger.sources.tables import Partitioning, Table
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    columns(model=STRING, metric=STRING, value=DOUBLE),
    Partitioning("model"),
)


def report_quality(
    warehouse: Warehouse, model_name: str, holdout_df: DataFrame, **metrics: str
) -> None:
    """Log and store the holdout row count and each metric, given as a SQL aggregate over ``holdout_df``."""
    metrics = {"rows": "count(*)", **metrics}
    values = holdout_df.agg(
        *[F.expr(sql).cast("double") for sql in metrics.values()]
    ).first()
    log.info("Quality of %s: %s", model_name, dict(zip(metrics, values)))
    rows = [(model_name, metric, value) for metric, value in zip(metrics, values)]
    warehouse.replace(
        MODEL_QUALITY,
        create_local_df(warehouse.spark, rows, MODEL_QUALITY.schema),
        [model_name],
    )


def read_quality_metrics(
    warehouse: Warehouse, model_name: str
) -> dict[str, float | None]:
    """Return the most recently reported metrics for a model."""
    return {
        row.metric: row.value
        for row in warehouse.read(MODEL_QUALITY, [model_name]).collect()
    }
