"""Five-stage pipeline that turns raw documents into training shards. Each stage reads the previous stage's full output.

Every stage operates on whole documents, treats null text as empty, and returns an empty table for empty input. All input
columns are preserved regardless of name; only sharding adds columns, overwriting any with the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import language, mixing, sharding
from skyledger.llm.decontamination import drop_leaks
from skyledger.llm.jaccard import drop_near_duplicates
from skyledger.llm.queries import QUALITY_TARGETS, train_quality_model, read_table
from skyledger.session import materialize, new_shared_path, drop_step_tables, step_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the ``lang`` labels.

    A row's ``lang`` may be null. If all labels are null, only documents without letters are dropped.
    """
    return language.drop_unidentified(docs, language.train(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target share. Never upsamples, and keeps all rows if none are labelled."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return mixing.resample_documents(docs, model, QUALITY_TARGETS, max_rate=1)


def write_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write all rows as shards under a new shared path, and read them back with their shard assignments."""
    return sharding.write_shards(docs, new_shared_path(spark, "shards"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_targets),
    ("sharding", write_training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with step_scope(spark):
        for _, stage in filter_stages:
            docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
            drop_step_tables(previous_docs)
        return final_stage(spark, docs, sf_dir)
