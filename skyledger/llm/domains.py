"""A classifier that predicts per-domain probabilities for each document without running Python on the executors.

Features are a document's distinct words plus a few bucketed text statistics. Only the most discriminative features are
selected, which bounds the model size, and their weights are fitted by multinomial logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.documents import document_key, valid_text
from skyledger.session import materialize, create_local_df, step_scope

MAX_DOMAINS = 64

# A feature is informative if its G statistic exceeds the number of domains by more than this margin.
_INFORMATIVE_THRESHOLD = 15


@dataclass(frozen=True)
class DomainModel:
    """A fitted domain classifier. Intercepts and per-feature weights follow the order of ``domains``."""

    domains: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]


def train(
    labelled_df: DataFrame, max_rows: int = 10_000, max_features: int = 2000
) -> DomainModel:
    """Train on the ``text`` and non-null ``domain`` of a hash-based sample of up to roughly ``max_rows`` rows.

    Deduplicates rows and selects at most ``max_features`` features. If no rows are labelled, the model has no domains.
    """
    valid_df = labelled_df.select(
        "domain", valid_text().alias("text"), F.xxhash64(document_key()).alias("hash")
    ).dropna()
    with step_scope(labelled_df.sparkSession):
        sampled_df = valid_df.filter(
            F.pmod("hash", F.lit(max(valid_df.count(), 1))) < max_rows
        ).distinct()
        features_df = materialize(
            _with_features(sampled_df).select("domain", "features")
        )
        domain_counts = dict(
            sorted(
                features_df.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
            )
        )
        if len(domain_counts) > MAX_DOMAINS:
            raise ValueError(f"There may be {MAX_DOMAINS} domains at most.")
        if len(domain_counts) < 2:
            return DomainModel(list(domain_counts), [0.0] * len(domain_counts), {})
        vocabulary = _select_informative_features(
            features_df, domain_counts, max_features
        ) or [""]
        vectors_df = CountVectorizerModel.from_vocabulary(
            vocabulary, "features", "vector"
        ).transform(features_df)
        training_df = vectors_df.select(
            "vector",
            (F.array_position(F.lit(list(domain_counts)), F.col("domain")) - 1).alias(
                "label"
            ),
        )
        reg_param = 0.3 / sum(domain_counts.values())
        estimator = LogisticRegression(
            family="multinomial", regParam=reg_param, standardization=False, maxIter=40
        )
        lr_model = estimator.setFeaturesCol("vector").fit(training_df.coalesce(4))
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    return DomainModel(
        list(domain_counts), lr_model.interceptVector.toArray().tolist(), weights
    )


def predict_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each distinct ``document`` with its row count (``rows``), word count (``n_tokens``) and ``posterior``.

    The posterior holds one probability per model domain. Null text is treated as empty and has no tokens.
    """
    schema = StructType.fromDDL("feature string, weights array<double>")
    weights_df = F.broadcast(
        create_local_df(docs.sparkSession, model.weights.items(), schema)
    )
    features_df = _with_features(
        docs.select(document_key().alias("document"), valid_text().alias("text"))
    )
    exploded_df = features_df.select(
        "document.*",
        "n_tokens",
        F.posexplode_outer("features").alias("position", "feature"),
    )
    joined_df = exploded_df.join(weights_df, "feature", "left").filter(
        "position = 0 OR weights IS NOT NULL"
    )

    row_count = F.count_if(F.col("position") == 0)
    logits = [
        intercept + F.zeroifnull(F.sum(F.col("weights")[i])) / row_count
        for i, intercept in enumerate(model.intercepts)
    ]
    logits_df = joined_df.groupBy("doc_id", "text_hash", "n_tokens").agg(
        row_count.alias("rows"), F.array(*logits).cast("array<double>").alias("logits")
    )
    odds_df = logits_df.withColumn(
        "odds", F.expr("transform(logits, logit -> exp(logit - array_max(logits)))")
    )
    return odds_df.selectExpr(
        "struct(doc_id, text_hash) AS document",
        "rows",
        "n_tokens",
        "transform(odds, value -> value / aggregate(odds, 0D, (a, b) -> a + b)) AS posterior",
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``n_tokens`` (word count) and ``features``. Text statistics contain a space to avoid colliding with words."""
    # Splitting on a single character avoids a regex, and replacing line breaks first is cheaper than a regex split.
    normalized_text = F.lower("text")
    for whitespace in "\n\r\t":
        normalized_text = F.replace(normalized_text, F.lit(whitespace), F.lit(" "))
    cleaned_text = F.replace(F.replace(normalized_text, F.lit(".")), F.lit(","))
    tokenized_df = df.withColumn(
        "words", F.array_remove(F.split(cleaned_text, " "), "")
    )
    tokenized_df = tokenized_df.withColumns(
        {"n_tokens": F.size("words").cast("long"), "kinds": F.array_distinct("words")}
    )
    num_words = F.greatest("n_tokens", F.lit(1))
    num_bytes = F.greatest(F.octet_length("text"), F.lit(1))
    text_stats = {
        "words": F.log2(num_words),
        "word length": num_bytes / num_words,
        "variety": 10 * F.size("kinds") / num_words,
        "line length": F.log2(
            num_words / (1 + _bytes_removed(F.replace("text", F.lit("\n"))))
        ),
        "symbols": F.log2(
            1
            + 100
            * _bytes_removed(F.regexp_replace("text", "[!-+/-@{-~]+", ""))
            / num_bytes
        ),
    }
    stat_features = [
        F.concat(F.lit(f"{name} "), F.floor(value))
        for name, value in text_stats.items()
    ]
    return tokenized_df.withColumn(
        "features", F.concat(F.array(*stat_features), "kinds")
    ).drop("words", "kinds")


def _bytes_removed(stripped_text: Column) -> Column:
    return F.octet_length("text") - F.octet_length(stripped_text)


def _select_informative_features(
    features_df: DataFrame, domain_counts: dict[str, int], max_features: int
) -> list[str]:
    """Select the features whose domain distribution differs most from the full sample's, ranked by G statistic."""
    total = sum(domain_counts.values())

    def compute_g_term(domain: str) -> Column:
        observed = F.count_if(F.col("domain") == domain)
        return (
            2
            * observed
            * F.log(
                F.greatest(observed, F.lit(1))
                / (F.count("*") * domain_counts[domain] / total)
            )
        )

    by_feature = features_df.select(
        "domain", F.explode("features").alias("feature")
    ).groupBy("feature")
    informative_df = by_feature.agg(
        sum(map(compute_g_term, domain_counts)).alias("statistic")
    ).filter(F.col("statistic") > _INFORMATIVE_THRESHOLD + len(domain_counts))
    return [
        row.feature
        for row in informative_df.orderBy(F.desc("statistic"), "feature")
        .limit(max_features)
        .collect()
    ]
