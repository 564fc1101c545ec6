"""Test the domain classifier and the fitting of per-document sampling rates."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import domains, mixing, queries
from skyledger.session import materialize
from tests.llm.corpus import (
    make_docs_df,
    write_data_dir,
    in_order,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    read_rows,
)

ROWS = [
    (i, prose(i, 40 + i % 30, lang), lang)
    for i, lang in enumerate(["en", "en", "fr"] * 80)
]


def train(spark, rows):
    return domains.train(make_docs_df(spark, rows).withColumn("domain", F.col("lang")))


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, ROWS + make_edge_case_rows())


def make_soft_memberships(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.0, 0.5, 0.3], 200)
    tokens = rng.integers(0, 500, 200)
    rows = [(i, 1, int(tokens[i]), posteriors[i].tolist()) for i in range(200)]
    memberships = spark.createDataFrame(
        rows, "id long, rows long, n_tokens long, posterior array<double>"
    ).coalesce(1)
    return materialize(memberships), (posteriors * tokens[:, None]).T


def get_fitted_rates(memberships, *args):
    return np.array(
        [
            rate
            for _, rate in in_order(
                mixing.fit_rates(memberships, *args).select("id", "rate")
            )
        ]
    )


def test_unclipped_rates_match_minimum_norm_adjustment(spark):
    memberships, domain_tokens = make_soft_memberships(spark)
    shares = np.array([0.5, 0.3, 0.2])
    tokens = domain_tokens.sum(axis=0)
    posteriors = domain_tokens / np.maximum(tokens, 1)
    expected = (
        1
        + np.linalg.solve(
            domain_tokens @ posteriors.T,
            shares * tokens.sum() - domain_tokens.sum(axis=1),
        )
        @ posteriors
    )
    assert get_fitted_rates(memberships, shares.tolist(), None, 4.0)[
        tokens > 0
    ] == pytest.approx(expected[tokens > 0], abs=0.02)


def test_rates_stay_within_bounds_and_meet_targets(spark):
    memberships, domain_tokens = make_soft_memberships(spark)
    rates = get_fitted_rates(memberships, [2, 3, 5], 12_000, 3.0)
    assert rates.min() == 0 and rates.max() <= 3
    assert domain_tokens @ rates == pytest.approx([2400, 3600, 6000], abs=12)


def test_infeasible_targets_use_max_rate_and_log_warning(spark, caplog):
    memberships, _ = make_soft_memberships(spark)
    assert set(get_fitted_rates(memberships, [1, 1, 1], 10**7, 2.0)) == {2.0}
    assert "instead of" in caplog.text


def test_resampling_meets_target_shares_and_preserves_schema(spark, model):
    docs = make_docs_df(spark, ROWS)
    resampled_df = mixing.resample_documents(
        docs, model, {"en": 1, "fr": 3, "unheard of": 5}
    )
    assert resampled_df.dtypes == docs.dtypes
    word_counts = dict(
        resampled_df.groupBy("lang").agg(F.sum(F.size(F.split("text", " ")))).collect()
    )
    assert word_counts["fr"] / sum(word_counts.values()) == pytest.approx(
        0.75, abs=0.06
    )
    assert sum(word_counts.values()) == pytest.approx(
        sum(len(text.split()) for _, text, _ in ROWS), rel=0.1
    )


def test_edge_case_rows_get_posterior_and_rate(spark, model):
    results = mixing.compute_mixture_rates(
        make_docs_df(spark, ROWS + make_edge_case_rows()),
        model,
        {"en": 9, "fr": 1},
        max_rate=1,
    ).collect()
    expected = [
        (row[0], len(re.findall("[^ \t\n.]+", row[1] or "")))
        for row in ROWS + make_edge_case_rows()
    ]
    assert in_order((row.doc_id, row.n_tokens) for row in results) == in_order(expected)
    assert all(sum(row.posterior.values()) == pytest.approx(1) for row in results)
    assert all(0 <= row.rate <= 1 and abs(row.copies - row.rate) < 1 for row in results)


def test_carriage_returns_are_delimiters_not_tokens(spark, model):
    (result,) = domains.predict_posteriors(
        make_docs_df(spark, [(1, "one\r\n\r\ntwo\rthree\r\n\r\n")]), model
    ).collect()
    assert result.n_tokens == 3


def test_scoring_uses_no_python_udfs(spark, model):
    assert not re.search(
        "Python|Pandas|Arrow",
        get_executed_plan(
            domains.predict_posteriors(materialize(make_docs_df(spark, ROWS)), model)
        ),
    )


@pytest.mark.parametrize(
    "training", [[], ROWS[:2], [(1, "same", "en"), (2, "same", "fr")]]
)
def test_degenerate_model_keeps_all_rows(spark, training):
    docs = make_docs_df(spark, ROWS[:20])
    assert in_order(
        mixing.resample_documents(docs, train(spark, training), {"en": 1, "fr": 1})
    ) == in_order(docs)


def test_predicts_held_out_labels(spark, data_dir):
    docs = queries.read_table(spark, data_dir)
    labels = queries.read_table(spark, data_dir, "labels")
    model = queries.train_quality_model(docs, labels.where("doc_id % 4 != 0"))
    results = domains.predict_posteriors(docs, model).collect()
    predictions = {
        row.document.doc_id: model.domains[np.argmax(row.posterior)] for row in results
    }
    correct = [
        predictions[doc_id]
        == ("toxic" if toxic else "clean" if quality else "low_quality")
        for doc_id, quality, toxic in read_rows(
            data_dir, "labels", ["doc_id", "quality", "toxic"]
        )
        if doc_id % 4 == 0
    ]
    assert np.mean(correct) >= 0.9


def test_query_meets_target_shares(spark, data_dir):
    rates_pdf = queries.domain_mixture(spark, data_dir).toPandas()
    for domain, share in queries.QUALITY_TARGETS.items():
        expected_tokens = (
            rates_pdf.rate * rates_pdf.n_tokens * rates_pdf[f"p_{domain}"]
        ).sum()
        assert expected_tokens / rates_pdf.n_tokens.sum() == pytest.approx(
            share, abs=1e-3
        )


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.domain_mixture(spark, write_data_dir(tmp_path, [])).collect() == []
