"""Cluster near duplicates with an exact Jaccard join on word shingles: the grouped prefix join of Bouros et al. (2012).

When all sets use the same global order, rarest shingle first, two similar sets must share a shingle in their short
*prefixes*. Texts with the same set size and prefix form a *group*. Group pairs go through size and positional filters
before being expanded into member pairs, which are verified on their full sets. Shingles unique to one text cannot
match, so a prefix records only their count, and near duplicates of a text fall into few groups.

A cluster has quadratically many matching pairs, but few are needed to connect it. Members are therefore first verified
against one leader per prefix shingle. The full join then covers all pairs that are not yet in the same cluster.

Two texts only need to be joined on their first common shingle. Shingles that occur in exactly the same texts, such as
those of a shared passage, therefore share one identifier in a prefix, and only the first is used as a join key.

Shingles are compared by 64-bit hashes, texts by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, is_run_start, sum_by
from skyledger.llm.documents import broadcast_if_small, prepare_workers, text
from skyledger.llm.parcels import (
    bucket_count,
    hash_to_bucket,
    pack,
    sum_entries,
    unpack,
)
from skyledger.llm.words import shingles, slice_by_bytes, split_words
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import adaptive_lookup_join
from skyledger.session import materialize, measured_broadcasts, step_scope

_ENTRIES_PER_TASK = 2**21
_SHARED = 0

# Repeat leader matching while the full join would average more candidate pairs per prefix entry than this.
_FEW_PARTNERS = 32

# Approximate maximum number of clusters that the full join compares a cluster with, per shingle and task.
_CLASSES_PER_TILE = 512


@dataclass(frozen=True)
class _SimilarityRule:
    """The shingle length and Jaccard threshold that define a match, evaluated in integer arithmetic."""

    words: int
    threshold: Fraction

    def prefix_length(self, size: Column) -> Column:
        """Return one more than the maximum number of a set's shingles that a matching set can lack."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            F.call_function("div", size * (denominator - numerator), F.lit(denominator))
            + 1
        )

    def suffices(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets of these sizes meet the threshold when they share ``overlap`` shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (denominator + numerator) >= (size_a + size_b) * numerator

    def may_link(self, a: str, b: str) -> Column:
        """Apply the positional filter: overlap is bounded by the shingles remaining from the first common one on."""
        return self.suffices(
            F.least(f"{a}.rest", f"{b}.rest"), F.col(f"{a}.size"), F.col(f"{b}.size")
        )


def find_near_duplicate_clusters(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace after lowercasing A-Z. A shingle set holds the text's distinct sequences of
    ``words`` words, or a single shingle of all its words if it has fewer. Two documents match if the Jaccard similarity
    of their sets is at least ``threshold``. Texts that are null or have no words never match. Null ids sort last, so
    ``component_id`` is null only if every id in the cluster is null.
    """
    clustered = _assign_clusters(docs, words, threshold)
    return clustered.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every matching pair of distinct texts as ``doc_a``, ``doc_b`` and their ``jaccard`` similarity.

    Each text is represented by its smallest id, or null if it has none; exact duplicates are paired only with that id.
    Unlike with ``find_near_duplicate_clusters``, the output grows quadratically with cluster size.
    """
    with step_scope(docs.sparkSession) as materialize_step, measured_broadcasts(
        docs.sparkSession
    ):
        rows, prefix_join = _prepare_prefix_join(docs, words, threshold, materialize)
        members = prefix_join.stored(prefix_join.members())
        edges = prefix_join.verified(
            prefix_join.remaining_pairs(
                members, prefix_join.stored(prefix_join.contests(members))
            )
        )
        min_ids = (
            rows.where("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("smallest"))
        )
        node_doc_ids = members.join(min_ids, "digest").select("node", "smallest")
        for side in "ab":
            edges = edges.join(node_doc_ids.toDF(side, f"id_{side}"), side)
        sorted_ids = F.array_sort(F.array("id_a", "id_b"))
        exact_duplicates = adaptive_lookup_join(rows, min_ids, ["digest"]).where(
            "doc_id > smallest"
        )
        pairs = edges.select(
            sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
        )
        return materialize_step(
            pairs.union(
                exact_duplicates.select("smallest", "doc_id", F.lit(1.0)).distinct()
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_clusters`` cluster.

    Ties go to the smallest text digest, and rows with the same id and text are deduplicated. Texts that are null or
    have no words never match, so they are kept.
    """
    row_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("digest")
    )
    rows = docs.select(F.struct("*").alias("row"), row_key.alias("identity"))
    with step_scope(docs.sparkSession) as materialize_step:
        key_stats = _assign_clusters(docs, words, threshold).groupBy(
            F.struct("doc_id", "digest").alias("identity")
        )
        key_stats = key_stats.agg(
            F.count("*").alias("rows"),
            F.expr("any(first = struct(doc_id, digest)) AS stays"),
        )
        duplicate_keys = materialize_step(key_stats.where("rows > 1 OR NOT stays"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    ).select("row")
    repeated_rows = rows.join(
        broadcast_if_small(duplicate_keys.where("stays")), "identity", "left_semi"
    )
    deduplicated = repeated_rows.groupBy("identity").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_rows.unionByName(deduplicated.select("row")).select("row.*")


def build_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array with per-text offsets."""
    hashes = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for chunk in slice_by_bytes(texts):
        chunk_hashes, offsets = shingles(
            split_words(pc.ascii_lower(texts[chunk])), words
        )
        for start, end in pairwise(offsets.tolist()):
            chunk_hashes[start:end].sort()
        is_first = is_run_start(chunk_hashes)
        is_first[offsets[offsets < len(chunk_hashes)]] = True
        hashes.append(chunk_hashes[is_first])
        sizes.append(np.diff(lengths_to_offsets(is_first)[offsets]))
    return np.concatenate(hashes).view(np.int64), lengths_to_offsets(
        np.concatenate(sizes)
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(text()))


def _prepare_prefix_join(
    docs: DataFrame,
    words: int,
    threshold: float,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, _PrefixJoin]:
    """Materialize each row's ``doc_id``, ``digest`` and set ``size``, and set up the join over the candidate texts."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    rule = _SimilarityRule(words, Fraction(threshold).limit_denominator(10**6))
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        text().alias("text"),
    )
    set_size_udf = F.arrow_udf(
        lambda batch: pa.array(np.diff(build_shingle_sets(batch, words)[1])), "long"
    )
    rows = materialize_fn(
        texts.select("doc_id", "digest", set_size_udf("text").alias("size"))
    )
    return rows, _PrefixJoin(texts, _find_candidate_texts(texts, rows, rule), rule)


def _assign_clusters(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``size`` and ``first``, its cluster's canonical id and digest."""
    with step_scope(docs.sparkSession) as materialize_step, measured_broadcasts(
        docs.sparkSession
    ):
        rows, prefix_join = _prepare_prefix_join(
            docs, words, threshold, materialize_step
        )
        labels = prefix_join.labels()
        rank = F.struct(
            F.col("doc_id").isNull(), F.struct("doc_id", "digest").alias("first")
        )
        per_text = (
            rows.where("size > 0")
            .groupBy("digest")
            .agg(F.min(rank).alias("rank"), F.count("*").alias("rows"))
        )
        per_cluster = (
            per_text.join(labels, "digest")
            .groupBy("label")
            .agg(F.min("rank").alias("class_rank"))
        )
        cluster_ranks = adaptive_lookup_join(labels, per_cluster, ["label"])
        ranked = per_text.join(cluster_ranks, "digest", "left").where(
            "rows > 1 OR class_rank < rank"
        )
        canonical = materialize_step(
            ranked.selectExpr(
                "digest", "nvl(class_rank, rank).first AS first"
            ).repartition(prefix_join.files)
        )
    joined = rows.join(broadcast_if_small(canonical), "digest", "left")
    return joined.withColumn("first", F.coalesce("first", F.struct("doc_id", "digest")))


def _find_candidate_texts(
    texts: DataFrame, rows: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Return the ``digest`` and ``size`` of each distinct text whose prefix may contain a shared shingle."""
    owner_key = F.xxhash64("digest").bitwiseOR(1).alias("owner")
    num_docs, total_shingles = rows.selectExpr("count(*)", "nvl(sum(size), 0)").first()
    num_buckets = bucket_count(texts.sparkSession, total_shingles, _ENTRIES_PER_TASK)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], 2**22):
                hashes, offsets = build_shingle_sets(batch["text"][chunk], rule.words)
                hashes, owners = _resolve_shingle_owners(
                    hashes,
                    np.repeat(batch["owner"][chunk].to_numpy(), np.diff(offsets)),
                )
                yield pack(
                    hash_to_bucket(hashes, num_buckets), shingle=hashes, owner=owners
                )

    def count_unshared(bucket: pa.Table) -> pa.Table:
        owners = _resolve_shingle_owners(*unpack(bucket, "shingle", "owner"))[1]
        owners = owners[owners != _SHARED]
        owners, unshared_counts = sum_by(owners, np.ones(len(owners), np.int32))
        return pa.table(
            pack(
                hash_to_bucket(owners, num_buckets),
                owner=owners,
                private=unshared_counts,
            )
        )

    bucketed = texts.select(owner_key, "text").mapInArrow(
        bucket_shingles, "bucket int, shingle array<long>, owner array<long>"
    )
    counts = bucketed.groupBy("bucket").applyInArrow(
        count_unshared, "bucket int, owner array<long>, private array<int>"
    )
    # If two texts collide on an owner key, their unshared shingles are counted together, so neither can be pruned.
    owners = (
        rows.where("size > 0")
        .groupBy(owner_key)
        .agg(F.collect_set(F.struct("digest", "size")).alias("texts"))
    )
    candidates = owners.join(sum_entries(counts), "owner", "left").where(
        (F.size("texts") > 1)
        | (
            F.coalesce("private", F.lit(0))
            < rule.prefix_length(F.col("texts")[0]["size"])
        )
    )
    num_partitions = bucket_count(texts.sparkSession, num_docs, _ENTRIES_PER_TASK)
    return materialize(candidates.select(F.inline("texts")).repartition(num_partitions))


def _resolve_shingle_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle with its owner, or ``_SHARED`` if it has several, to avoid shuffling duplicates."""
    codes, distinct_hashes = pd.factorize(hashes)
    owner_by_code = np.empty(len(distinct_hashes), np.int64)
    owner_by_code[codes] = owners
    owner_by_code[codes[owner_by_code[codes] != owners]] = _SHARED
    return distinct_hashes, owner_by_code


class _PrefixJoin:
    """Prefix-filtered self-join of the candidate texts, each identified by a numeric ``node`` id.

    A *member* is a node with its set ``size``, its ``shared`` shingle count, the shared shingles in its ``prefix``, its
    ``group`` and a cluster ``label``. Nodes share a label only if verified matches connect them.
    """

    def __init__(
        self, texts: DataFrame, candidates: DataFrame, rule: _SimilarityRule
    ) -> None:
        num_candidates, total_shingles = candidates.selectExpr(
            "count(*)", "nvl(sum(size), 0)"
        ).first()
        self.rule = rule
        self.files = bucket_count(texts.sparkSession, total_shingles, _ENTRIES_PER_TASK)
        joined = adaptive_lookup_join(
            texts.drop("doc_id"),
            broadcast_if_small(candidates, num_candidates),
            ["digest"],
        )
        distinct = joined.dropDuplicates(["digest"])
        self.nodes = materialize(
            distinct.repartition(self.files).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )

    def labels(self) -> DataFrame:
        """Return a ``label`` for each candidate ``digest`` that identifies its connected component."""
        members = self.stored(self.members())
        # Each member takes the label of a matching leader. Any edge skipped here is found again later.
        edges = self.verified(
            self.leader_pairs(members, F.col("size") - F.col("shared"))
        )
        members = self.stored(
            _update_labels(members, edges.groupBy("a").agg(F.min("b")))
        )
        prev_num_pairs = float("inf")
        for attempt in count():
            bounds = self.stored(self.contests(members))
            num_pairs, num_entries = bounds.selectExpr(
                "sum(IF(early, texts * (rivals - texts), 0))", "sum(texts)"
            ).first()
            if not num_pairs:
                break
            if (
                num_pairs <= _FEW_PARTNERS * num_entries
                or num_pairs > prev_num_pairs / 2
            ):
                members = self.merged(members, self.remaining_pairs(members, bounds))
                break
            members = self.stored(
                self.merged(
                    members,
                    self.leader_pairs(members, F.xxhash64("node", F.lit(attempt))),
                )
            )
            prev_num_pairs = num_pairs
        return members.select("digest", "label")

    def stored(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` with a partition count sized for the nodes, usually a small fraction of the corpus."""
        return materialize(rows.repartition(self.files))

    def members(self) -> DataFrame:
        """Return the nodes that have a shared shingle in their prefix, each labelled as its own cluster."""
        words = self.rule.words
        sets = F.arrow_udf(
            lambda texts: _to_list_array(*build_shingle_sets(texts, words)),
            "array<long>",
        )("text")
        entries = self.nodes.select("node", F.explode_outer(sets).alias("shingle"))
        aggregates = [
            F.count("*").alias("count"),
            F.bit_xor(F.xxhash64("node")).alias("name"),
        ]
        frequencies = self.stored(
            entries.groupBy("shingle").agg(*aggregates).where("count > 1")
        )
        by_frequency = F.sort_array(F.collect_list(F.struct("count", "name")))[
            "name"
        ].alias("shingles")
        ordered = (
            entries.join(frequencies, "shingle")
            .groupBy("node")
            .agg(by_frequency, F.count("*").alias("shared"))
        )
        shared_prefix_length = self.rule.prefix_length(F.col("size")) - (
            F.col("size") - F.col("shared")
        )
        return (
            ordered.join(self.nodes.drop("text"), "node")
            .where(shared_prefix_length > 0)
            .withColumn(
                "prefix", F.slice("shingles", 1, shared_prefix_length.cast("int"))
            )
            .withColumns(
                {
                    "group": F.xxhash64("size", "shared", "prefix"),
                    "label": F.col("node"),
                }
            )
            .drop("shingles")
        )

    def leader_pairs(self, members: DataFrame, rank: Column) -> DataFrame:
        """Pair each member with the leader of each of its prefix shingles, the member with the lowest ``rank``."""
        group_leader = F.min(F.struct(rank.alias("rank"), "node", "label")).alias(
            "head"
        )
        entries = _explode_prefixes(
            members.groupBy("group", "size", "shared", "prefix").agg(group_leader)
        )
        entries = entries.select(
            "shingle", "group", F.struct("head", "size", "rest").alias("entry")
        )
        leaders = entries.groupBy("shingle").agg(F.min("entry").alias("leader"))
        candidates = adaptive_lookup_join(entries, leaders, ["shingle"]).where(
            self.rule.may_link("entry", "leader")
        )
        group_pairs = candidates.selectExpr(
            "group", "leader.head.node AS b", "leader.head.label AS label_b"
        ).distinct()
        member_pairs = members.selectExpr(
            "group", "node AS a", "label AS label_a"
        ).join(group_pairs, "group")
        return member_pairs.where("label_a != label_b").drop("group")

    def contests(self, members: DataFrame) -> DataFrame:
        """Return each cluster's minimum ``size`` and maximum ``rest`` for prefix shingles found in several clusters.

        In the smaller of two matching sets, the first common shingle is always ``early``: enough shingles remain to
        match a set of the same size. ``texts`` counts the cluster's texts with that shingle, and ``rivals`` is the
        total across all clusters.
        """
        stats = _explode_prefixes(members).groupBy("shingle", "label")
        stats = stats.agg(
            *map(
                F.expr,
                ["min(size) AS size", "max(rest) AS rest", "double(count(*)) AS texts"],
            )
        )
        totals = stats.groupBy("shingle").agg(
            F.count("*").alias("classes"), F.sum("texts").alias("rivals")
        )
        bounds = adaptive_lookup_join(stats, totals.where("classes > 1"), ["shingle"])
        return bounds.withColumn(
            "early", self.rule.suffices(F.col("rest"), F.col("size"), F.col("size"))
        )

    def remaining_pairs(self, members: DataFrame, bounds: DataFrame) -> DataFrame:
        """Return all cross-cluster candidate pairs, filtering by cluster and by group before expanding to members."""
        num_tiles = F.ceil(F.col("classes") / _CLASSES_PER_TILE)
        entry = F.struct("label", "size", "rest", "early")
        salted = bounds.where("early").select(
            "shingle", F.pmod(F.xxhash64("label"), num_tiles), entry
        )
        replicated = bounds.select(
            "shingle", F.explode(F.sequence(F.lit(0), num_tiles - 1)), entry
        )
        pairs = (
            salted.toDF("shingle", "tile", "x")
            .join(replicated.toDF("shingle", "tile", "y"), ["shingle", "tile"])
            .where(
                F.expr("IF(y.early, x.label < y.label, x.label != y.label)")
                & self.rule.may_link("x", "y")
            )
            .selectExpr(
                "shingle",
                "least(x.label, y.label) AS label_a",
                "greatest(x.label, y.label) AS label_b",
            )
        )
        groups = _explode_prefixes(
            members.select("group", "label", "size", "shared", "prefix").distinct()
        )
        group_entries = groups.select(
            "shingle", "label", "group", F.struct("size", "rest", "before")
        )
        for side in "ab":
            join_keys = ["shingle", f"label_{side}"]
            pairs = pairs.join(
                group_entries.toDF(*join_keys, f"group_{side}", side), join_keys
            )
        already_paired = F.expr("(a.before = b.before) IS TRUE")
        pairs = pairs.where(~already_paired & self.rule.may_link("a", "b"))
        pairs = pairs.select("group_a", "label_a", "group_b", "label_b").distinct()
        for side in "ab":
            join_keys = [f"group_{side}", f"label_{side}"]
            pairs = pairs.join(
                members.select("group", "label", "node").toDF(*join_keys, side),
                join_keys,
            )
        return pairs.drop("group_a", "group_b")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return labels ``a`` and ``b`` and the ``jaccard`` similarity of pairs whose full sets meet the threshold."""
        for side in "ab":
            node_texts = self.nodes.selectExpr(
                f"node AS {side}", f"size AS size_{side}", f"text AS text_{side}"
            )
            pairs = pairs.join(node_texts, side)
        words = self.rule.words
        overlap_udf = F.arrow_udf(
            lambda a, b: _count_shared_shingles(a, b, words), "long"
        )
        # Marked as nondeterministic only to stop Spark from evaluating the UDF again for the filter.
        scored = pairs.withColumn(
            "overlap", overlap_udf.asNondeterministic()("text_a", "text_b")
        )
        edges = scored.where(
            self.rule.suffices(F.col("overlap"), F.col("size_a"), F.col("size_b"))
        )
        return edges.selectExpr(
            "label_a AS a",
            "label_b AS b",
            "overlap / (size_a + size_b - overlap) AS jaccard",
        )

    def merged(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the candidate pairs and merge the clusters that their matches connect."""
        return _update_labels(
            members, connected_components(self.verified(pairs).repartition(self.files))
        )


def _explode_prefixes(groups: DataFrame) -> DataFrame:
    """Emit each distinct prefix ``shingle``, the one ``before`` it, and ``rest``, the shingle count from it onward."""
    exploded = groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
    distinct = exploded.withColumn(
        "before", F.get("prefix", F.col("position") - 1)
    ).where("NOT before <=> shingle")
    return distinct.withColumn("rest", F.col("shared") - F.col("position")).drop(
        "prefix", "position", "shared"
    )


def _update_labels(members: DataFrame, new_labels: DataFrame) -> DataFrame:
    joined = members.join(new_labels.toDF("label", "new_label"), "label", "left")
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes)


def _count_shared_shingles(left: pa.Array, right: pa.Array, words: int) -> pa.Array:
    overlaps = []
    for chunk in slice_by_bytes(left):
        for a, b in zip(
            *(
                _to_list_array(*build_shingle_sets(texts[chunk], words))
                for texts in (left, right)
            )
        ):
            overlaps.append(len(np.intersect1d(a.values, b.values, assume_unique=True)))
    return pa.array(overlaps, pa.int64())
