"""Block-wise explode that spreads large row expansions, such as filling a long gap, across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def explode_first_block(df: DataFrame, index_col: str, count: Column) -> DataFrame:
    """Repeat each row ``count`` times, capped at ``BLOCK_ROWS``, with a zero-based index in ``index_col``."""
    return df.withColumn(
        index_col,
        F.explode(F.sequence(F.lit(0), F.least(count, F.lit(BLOCK_ROWS)) - 1)),
    )


def explode_remaining_blocks(df: DataFrame, index_col: str, count: Column) -> DataFrame:
    """Generate the rows not covered by ``explode_first_block``, repartitioning the blocks before exploding them."""
    block_starts = F.sequence(F.lit(0), count - 1, F.lit(BLOCK_ROWS))
    blocks = (
        df.filter(count > BLOCK_ROWS)
        .withColumn(index_col, F.explode(block_starts))
        .filter(F.col(index_col) > 0)
    )
    repartitioned = blocks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return repartitioned.withColumn(
        index_col,
        F.explode(
            F.sequence(index_col, F.least(F.col(index_col) + BLOCK_ROWS, count) - 1)
        ),
    )
