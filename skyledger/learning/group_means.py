"""Hierarchical group means, with each subgroup (``narrow``) shrunk towards its parent group (``broad``)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import all_not_null
from skyledger.session import materialize


@dataclass(frozen=True)
class GroupMeans:
    """Two-level shrinkage estimator. With ``prior_rows`` examples, the subgroup and parent means have equal weight."""

    broad: Sequence[str]
    narrow: Sequence[str]
    prior_rows: float
    default: float

    def fit(self, train_df: DataFrame, target: Column) -> DataFrame:
        """Compute one ``estimate`` per subgroup, plus one per parent group with nulls in the ``narrow`` columns."""
        stats_df = train_df.groupBy(*self.broad, *self.narrow).agg(
            F.avg(target).alias("own"),
            (F.count("*") / (F.count("*") + self.prior_rows)).alias("trust"),
        )
        # Use the shrinkage weight (``trust``) rather than row count so one large subgroup cannot dominate the parent mean.
        parent_df = stats_df.groupBy(*self.broad).agg(
            F.expr("sum(own * trust) / sum(trust) AS estimate")
        )
        subgroup_df = stats_df.join(parent_df, list(self.broad)).selectExpr(
            *self.broad, *self.narrow, "estimate + trust * (own - estimate) AS estimate"
        )
        return subgroup_df.unionByName(parent_df, allowMissingColumns=True)

    def predict(self, df: DataFrame, model: DataFrame, output_col: str) -> DataFrame:
        """Add each row's subgroup estimate, falling back to the parent estimate and then to the default."""
        is_subgroup = all_not_null(*self.narrow)
        subgroup_df = model.filter(is_subgroup).selectExpr(
            *self.broad, *self.narrow, "estimate AS narrow_estimate"
        )
        # Materialize the few parent rows so Spark sees their true size and broadcasts them regardless of model size.
        parent_df = materialize(
            model.filter(~is_subgroup).selectExpr(
                *self.broad, "estimate AS broad_estimate"
            )
        )
        estimate = F.coalesce("narrow_estimate", "broad_estimate", F.lit(self.default))
        return (
            df.join(subgroup_df, [*self.broad, *self.narrow], "left")
            .join(parent_df, list(self.broad), "left")
            .select(*df.columns, estimate.alias(output_col))
        )
