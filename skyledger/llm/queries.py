"""Queries that run each corpus operator with standard parameters on a data directory's full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import domains, language, mixing, sharding, suffix_tree, token_files
from skyledger.llm.decontamination import find_leaks
from skyledger.llm.documents import broadcast_if_small
from skyledger.llm.jaccard import find_near_duplicate_clusters
from skyledger.llm.licences import scan_licences
from skyledger.llm.repeats import remove_repeats
from skyledger.session import materialize, new_shared_path
from skyledger.sources.inputs import input_path

# Target token proportions for the domains of ``train_quality_model``.
QUALITY_TARGETS = {"clean": 0.9, "low_quality": 0.06, "toxic": 0.04}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> domains.DomainModel:
    """Train a classifier for the domains ``clean``, ``low_quality`` and ``toxic`` on the documents in ``labels``.

    Each document takes its worst label. Documents whose labels are too incomplete to determine a domain are excluded.
    """
    domain_expr = "CASE WHEN max(toxic) = 1 THEN 'toxic' WHEN min(quality) = 0 THEN 'low_quality' "
    domain_expr += "WHEN max(toxic) = 0 AND min(quality) = 1 THEN 'clean' END AS domain"
    domain_labels_df = materialize(
        labels.groupBy("doc_id").agg(F.expr(domain_expr)).dropna()
    )
    return domains.train(
        docs.select("doc_id", "text").join(
            broadcast_if_small(domain_labels_df), "doc_id"
        )
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain probabilities, and its sampling rate and copy count for the target mixture."""
    docs = read_table(spark, data_dir)
    rates_df = mixing.compute_mixture_rates(
        docs,
        train_quality_model(docs, read_table(spark, data_dir, "labels")),
        QUALITY_TARGETS,
    )
    probability_cols = [
        F.zeroifnull(F.col("posterior")[domain]).alias(f"p_{domain}")
        for domain in QUALITY_TARGETS
    ]
    return rates_df.select("doc_id", "n_tokens", *probability_cols, "rate", "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match with its similarity."""
    leaks_df = find_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = F.array_min(
        F.transform(
            "matches",
            lambda match: F.struct(-match["similarity"], match.alias("match")),
        )
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        best_match["match"]["item_id"].alias("item_id"),
        F.zeroifnull(best_match["match"]["similarity"]).alias("similarity"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, most restrictive licence category and number of licence sentences."""
    return scan_licences(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "array_join(licences, ' AND ') AS licences",
        "category",
        "size(sentences) AS n_sentences",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's location, length and checksum."""
    output_dir = new_shared_path(spark, "tokens")
    tokenizer_path = token_files.tokenizer_path("word_bpe_49k.json")
    token_files.write_tokens(
        read_table(spark, data_dir), output_dir, tokenizer_path, end_id=2
    )
    return token_files.read_tokens(spark, output_dir, with_ids=False)


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, then read back each document's shard assignment."""
    sharded_df = sharding.write_shards(
        read_table(spark, data_dir), new_shared_path(spark, "shards")
    )
    return sharded_df.select("doc_id", "n_bytes", "depth", "shard")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster, linking documents whose three-word shingles have Jaccard similarity >= 0.9."""
    return find_near_duplicate_clusters(
        read_table(spark, data_dir), words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir), length=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree model trained on six of seven folds."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = suffix_tree.train(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scores_df = suffix_tree.score(docs, model).withColumn("held_out", held_out)
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions_df = language.identify_languages(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given holdout fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
