"""Resample a corpus to target domain weights under soft domain assignments, using only DataFrame functions.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` is expected to contribute ``r * t * p[d]`` tokens
to domain ``d``. The rates minimise the squared errors of the domain totals, each divided by the domain's token count
in the corpus, subject to ``0 <= r <= max_rate``. They are fitted by projected gradient descent with momentum, starting
from a uniform rate. In the token-weighted norm the gradient's Lipschitz constant is 1, so the step size needs no
tuning. Each step runs one aggregation over all documents and collects only one value per domain to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import broadcast_if_small, document_key
from skyledger.llm.domains import DomainModel, predict_posteriors
from skyledger.session import materialize, drop_step_tables, step_scope

_STEPS_PER_TABLE = 8

_log = logging.getLogger(__name__)


def compute_mixture_rates(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posterior`` by domain, sampling ``rate`` and number of ``copies`` for each row.

    ``targets`` holds relative weights. Model domains missing from it get weight 0, and the weights of domains unknown
    to the model are redistributed among the rest. If no weight remains, or there are no tokens, every rate is 1.
    ``total_tokens`` defaults to the corpus token count, reduced if a domain could not meet its target at ``max_rate``.
    Infeasible targets are approximated as closely as possible.

    ``copies`` is the rate stochastically rounded using a hash of ``seed``, id and text, so its expected value is the
    rate and duplicate rows get the same count. A null or empty text has no tokens, and its posterior sets its rate.
    """
    rates_df = _sample_copy_counts(docs, model, targets, total_tokens, max_rate, seed)
    posterior_by_domain = F.map_from_arrays(
        F.array(*map(F.lit, model.domains)).cast("array<string>"), "posterior"
    )
    joined_df = docs.select("doc_id", document_key().alias("document")).join(
        rates_df, "document"
    )
    return joined_df.select(
        "doc_id", "n_tokens", posterior_by_domain.alias("posterior"), "rate", "copies"
    )


def resample_documents(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` count from ``compute_mixture_rates``, preserving all columns."""
    rates_df = _sample_copy_counts(docs, model, targets, total_tokens, max_rate, seed)
    copy_overrides_df = rates_df.select("document", "copies").filter("copies != 1")
    keyed_df = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    keyed_df = keyed_df.join(broadcast_if_small(copy_overrides_df), "document", "left")
    return keyed_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    ).select("row.*")


def fit_rates(
    posteriors_df: DataFrame,
    weights: list[float],
    total_tokens: float | None,
    max_rate: float,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Fit the sampling rates and add them as a ``rate`` column.

    ``posteriors_df`` must be materialized, with ``rows``, ``n_tokens`` and a ``posterior`` ordered like ``weights``.
    Fitting stops when no domain's error exceeds ``tolerance * total_tokens``, or when a step without momentum changes
    no domain total by more than a tenth of that.
    """
    available_tokens = _expected_tokens(
        posteriors_df.withColumn("rate", F.lit(1.0)), len(weights)
    )
    weights = [
        weight * (tokens > 0) for weight, tokens in zip(weights, available_tokens)
    ]
    if not sum(weights):
        return posteriors_df.withColumn("rate", F.lit(1.0))
    shares = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        total_tokens = min(
            sum(available_tokens),
            *(
                max_rate * tokens / share
                for tokens, share in zip(available_tokens, shares)
                if share
            ),
        )
    target_totals = [share * total_tokens for share in shares]

    initial_rate = min(total_tokens / sum(available_tokens), max_rate)
    rates_df = posteriors_df.withColumns(
        {"rate": F.lit(float(initial_rate)), "previous": F.lit(float(initial_rate))}
    )
    totals = prev_totals = [initial_rate * tokens for tokens in available_tokens]
    checkpoint_df, steps_since_restart = None, 0

    def compute_loss(domain_totals: list[float]) -> float:
        return sum(
            (target - total) ** 2 / tokens
            for target, total, tokens in zip(
                target_totals, domain_totals, available_tokens
            )
            if tokens
        )

    for step in range(1, max_steps + 1):
        if _max_abs_difference(target_totals, totals) <= tolerance * total_tokens:
            break
        # Totals are linear in the rates, so the lookahead totals can be extrapolated from the last two steps.
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            total + momentum * (total - prev_total)
            for total, prev_total in zip(totals, prev_totals)
        ]
        residuals = [
            (target - total) / tokens if tokens else 0.0
            for target, total, tokens in zip(target_totals, lookahead, available_tokens)
        ]
        rates_df = rates_df.withColumns(
            {
                "rate": _projected_gradient_step(momentum, residuals, max_rate),
                "previous": F.col("rate"),
            }
        )
        if step % _STEPS_PER_TABLE == 0:
            rates_df = materialize(rates_df)
            drop_step_tables(checkpoint_df)
            checkpoint_df = rates_df
        totals, prev_totals = _expected_tokens(rates_df, len(weights)), totals
        stalled = (
            _max_abs_difference(totals, prev_totals) <= tolerance * total_tokens / 10
        )
        if stalled and not steps_since_restart:
            break
        steps_since_restart = (
            0
            if stalled or compute_loss(totals) > compute_loss(prev_totals)
            else steps_since_restart + 1
        )
    if _max_abs_difference(target_totals, totals) > 10 * tolerance * total_tokens:
        _log.warning(
            "The mixture reaches %s tokens by domain instead of %s.",
            totals,
            target_totals,
        )
    return rates_df.drop("previous")


def _sample_copy_counts(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    total_tokens: float | None,
    max_rate: float,
    seed: int,
) -> DataFrame:
    if min([*targets.values(), total_tokens or 0]) < 0 or max_rate <= 0:
        raise ValueError(
            "Weights and the token total must not be negative, and max_rate must be positive."
        )
    with step_scope(docs.sparkSession) as keep:
        weights = [targets.get(domain, 0.0) for domain in model.domains]
        rates_df = fit_rates(
            materialize(predict_posteriors(docs, model)),
            weights,
            total_tokens,
            max_rate,
        )
        uniform_sample = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document"), 32) / 2**32
        )
        return keep(
            rates_df.withColumn(
                "copies", F.floor(F.col("rate") + uniform_sample).cast("int")
            )
        )


def _projected_gradient_step(
    momentum: float, residuals: list[float], max_rate: float
) -> Column:
    """Compute a document's next rate: apply momentum, take a gradient descent step and clip to ``[0, max_rate]``."""
    next_rate = F.col("rate") + momentum * (F.col("rate") - F.col("previous"))
    next_rate += sum(
        F.col("posterior")[i] * residual for i, residual in enumerate(residuals)
    )
    return F.least(F.greatest(next_rate, F.lit(0.0)), F.lit(float(max_rate)))


def _expected_tokens(rates_df: DataFrame, num_domains: int) -> list[float]:
    tokens = F.col("rate") * F.col("rows") * F.col("n_tokens")
    sums = [
        F.zeroifnull(F.sum(tokens * F.col("posterior")[i])) for i in range(num_domains)
    ]
    return list(rates_df.agg(*sums).first()) if num_domains else []


def _max_abs_difference(first: list[float], second: list[float]) -> float:
    return max(abs(a - b) for a, b in zip(first, second))
