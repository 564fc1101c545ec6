"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. A *state* is a
context of up to ``depth`` tokens, and its parent is that context without its oldest token. The root predicts
``(c + 1) / (N + V + 1)`` for a token with count ``c``, given ``N`` training tokens and a vocabulary of size ``V``.
Every other state interpolates its own counts with its parent's prediction; the parent's weight grows with the state's
number of distinct successors.

The states and their counts grow with the corpus, so they are stored in a table of *branches* partitioned by context,
and tokens are shuffled to the matching bucket. Contexts too frequent for one task form the *trunk*. Only the list of
trunk contexts is broadcast: their counts are a separate table, partitioned by successor word. The split between trunk
and branches does not affect scores. Words and contexts are 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import branches
from skyledger.llm.arrays import (
    HashIndex,
    mix64,
    lengths_to_offsets,
    is_run_start,
    positions,
    dense_rank,
    remainder,
    runs,
    sum_by,
)
from skyledger.llm.documents import document_key, prepare_workers, text
from skyledger.llm.parcels import (
    PackedLayout,
    to_binary_array,
    bucket_count,
    hash_to_bucket,
    pack,
    sum_entries,
)
from skyledger.llm.words import slice_by_bytes, split_words
from skyledger.operators.counting import explode_first_block, explode_remaining_blocks
from skyledger.session import materialize, step_scope

_END = 1
_SLAB_BYTES = 2**22
# Split text in chunks small enough for the intermediate arrays to fit in one core's CPU cache.
_SPLIT_BYTES = 2**18
_TOKENS_PER_BUCKET = 3 * 2**20
_BYTES_PER_TOKEN = 6
# A context is frequent (a hot key) if its tokens would fill this fraction of a bucket.
_BUSY_FILL = 1 / 4
# N-grams are several times the size of the stored texts, so they are shuffled in sequential passes (waves).
_TRUNK_WAVES = 2
_BRANCH_WAVES = 4
_SCORING_WAVES = 5
_COUNTS = PackedLayout(word=np.int64, state=np.int32, count=np.int64)
_STORED_COUNTS = PackedLayout(words=np.int64, state=np.int32, count=np.int64)
_WORDS_PER_ROW = 256
_SLOTS = PackedLayout(word=np.int64, state=np.int32, sender=np.int32)
_CHANCES = PackedLayout(
    label=np.int64, base=np.float64, chance=np.float64, held_out=np.float64
)
_TOKENS = PackedLayout(word=np.int64, state=np.int32, asker=np.int64)
_SCORES = PackedLayout(
    key=np.int64,
    n_tokens=np.int32,
    n_known=np.int32,
    rows=np.int32,
    base_score=np.float64,
    score=np.float64,
)
_SUMS = ["n_tokens", "n_known", "rows", "base_score", "score"]
_SUMMED = (
    "key long, n_tokens long, n_known long, rows long, base_score double, score double"
)


@dataclass(frozen=True)
class Tree:
    """The trunk as parallel arrays, parents first. State 0 is the root, and a depth-1 context is its word's hash."""

    context: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    total: np.ndarray
    kept: np.ndarray
    kinds: np.ndarray | None = None
    smoothing: float = 0

    def descend(
        self, preceding: Sequence[np.ndarray], n_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's deepest trunk state, even if pruned, and the hash of the next longer context, if any."""
        states = np.zeros(n_tokens, np.int32)
        next_contexts = (
            preceding[0].copy() if preceding else np.zeros(n_tokens, np.int64)
        )
        hashes = next_contexts
        indices = None
        mixed_hashes = mix64(self.context.view(np.uint64)).view(np.int64)
        for depth, words in enumerate(preceding, 1):
            if depth > 1:
                next_contexts[indices] = hashes = words[indices] + mixed_hashes.take(
                    states[indices]
                )
            level_states = np.flatnonzero(self.depth == depth)
            matched, level_indices = HashIndex(self.context[level_states]).hits(hashes)
            indices = indices[matched] if depth > 1 else matched
            states[indices] = level_states[level_indices]
        return states, next_contexts

    def nearest_kept(self) -> np.ndarray:
        """Map each state to itself or, if it was pruned, to its nearest unpruned ancestor."""
        states = np.arange(len(self.context), dtype=np.int32)
        while (is_pruned := ~self.kept[states]).any():
            states[is_pruned] = self.parent[states[is_pruned]]
        return states

    def spread(self, words: np.ndarray, buckets: int) -> np.ndarray:
        """Return the number of salts each word needs to fill at most a quarter of any bucket."""
        n_salts = np.minimum(
            np.ceil(4 * buckets * (self.total / max(self.total[0], 1))), buckets
        ).astype(np.int64)
        needs_salting = (self.depth == 1) & (n_salts > 1)
        return np.append(n_salts[needs_salting], 1)[
            positions(self.context[needs_salting], words)
        ]

    def route(self, words: np.ndarray, salts: np.ndarray, buckets: int) -> np.ndarray:
        """Return each word's bucket, using the salts to distribute frequent words over several buckets."""
        return (
            hash_to_bucket(words, buckets) + salts % self.spread(words, buckets)
        ) % buckets


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained model: the trunk's ``tree`` and ``counts``, plus all other states up to ``depth`` in ``branches``.

    ``counts`` records how often each word followed each trunk state. The branches are hash-partitioned into
    ``buckets`` buckets.
    """

    tree: Tree
    counts: DataFrame
    branches: DataFrame
    depth: int
    buckets: int

    @property
    def train_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.tree.total[0])


@dataclass(frozen=True)
class _Wave:
    """A pass over one of ``count`` equal ranges of ``buckets``. Its shuffle files are removed before the next starts.

    For scoring, each bucket's tokens are salted into ``lanes`` sub-buckets, and its branches are replicated to each.
    """

    buckets: int
    number: int = 0
    count: int = 1
    lanes: int = 1

    def has(self, bucket: np.ndarray | Column) -> np.ndarray | Column:
        # A range predicate lets the Parquet reader skip the files of other waves.
        start, end = (
            self.buckets * number // self.count
            for number in (self.number, self.number + 1)
        )
        return (bucket >= start) & (bucket < end)


def train(
    docs: DataFrame,
    depth: int = 3,
    min_count: int = 2,
    min_divergence: float = 0.01,
    smoothing: float = 4.0,
) -> SuffixTreeModel:
    """Train a model on every token of ``docs``. Empty input gives a root-only model that scores every text as 0.

    A context becomes a state if it precedes at least ``min_count`` tokens, and its smoothed predictions diverge from
    its parent's by at least ``min_divergence`` nats per token, or a longer context's do. The divergence is a
    leave-one-out estimate, since every sparse context would otherwise pass. A context seen once therefore has zero
    divergence, so with the default ``min_count`` only the divergence threshold matters.
    """
    if min_count < 1:
        raise ValueError("min_count is a number of tokens, and must be at least 1.")
    spark = docs.sparkSession
    config = branches.GrowthConfig(min_count, min_divergence, smoothing)
    prepare_workers(spark)
    texts = docs.select(text().alias("text"))
    buckets = bucket_count(
        spark, _estimate_token_count(texts), _TOKENS_PER_BUCKET // (depth + 1)
    )
    with step_scope(spark) as materialize_output:
        tree = _find_frequent_contexts(texts, depth, _BUSY_FILL / buckets)
        counts = materialize_output(_count_successors(texts, tree))
        total, n_distinct = _sum_by_state(
            counts, tree, _totals_and_distinct_counts, ["total", "kinds"]
        )
        tree = replace(tree, total=total, kinds=n_distinct, smoothing=smoothing)
        (gain,) = _sum_by_state(counts, tree, _held_out_gains, ["gain"])
        word_buckets = bucket_count(spark, int(total[0]), _TOKENS_PER_BUCKET)
        packed_counts = materialize(
            _pack_trunk_counts(tree, counts, _Wave(word_buckets))
        )
        # Branch data is mostly small numbers, which Spark's default codec compresses poorly.
        wave_dfs = [
            materialize_output(
                _grow_wave_branches(
                    texts, tree, packed_counts, word_buckets, depth, config, wave
                ),
                codec="zstd",
            )
            for wave in _plan_waves(spark, buckets, _BRANCH_WAVES)
        ]
        branches_df = reduce(DataFrame.union, wave_dfs)
        states_with_branches = (
            branches_df.select(F.explode("trunk")).distinct().toArrow()[0].to_numpy()
        )
    keep_mask = config.passes(total, gain) | (tree.depth == 0)
    keep_mask[states_with_branches] = True
    for level in range(depth, 0, -1):
        keep_mask[tree.parent[keep_mask & (tree.depth == level)]] = True
    return SuffixTreeModel(
        replace(tree, kept=keep_mask), counts, branches_df, depth, buckets
    )


def score(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``base_score`` uses only the root (unigram) state, and ``score`` uses the longest matching state at each token. A
    null or empty text is scored as a single end token.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    keyed_docs = docs.select(
        "doc_id", F.xxhash64(document_key()).alias("key"), text().alias("text")
    )
    texts = keyed_docs.drop("doc_id")
    estimated_tokens = _estimate_token_count(keyed_docs)
    word_buckets = bucket_count(
        spark, max(estimated_tokens, int(model.tree.kinds.sum())), _TOKENS_PER_BUCKET
    )
    lanes = max(
        round(
            estimated_tokens
            / (model.buckets * (_TOKENS_PER_BUCKET // (model.depth + 1)))
        ),
        1,
    )
    with step_scope(spark) as materialize_output:
        waves = _plan_waves(spark, model.buckets, _SCORING_WAVES, lanes)
        branch_results = reduce(
            DataFrame.union,
            [
                materialize(_score_branches(texts, model, wave, word_buckets))
                for wave in waves
            ],
        )
        partial_sums = [branch_results.where("key IS NOT NULL").select("key", *_SUMS)]
        unscored_df = branch_results.where("key IS NULL").drop("key", *_SUMS)
        unscored_fraction = (
            unscored_df.agg(F.sum(F.length("word") / 8)).first()[0] or 0
        ) / max(estimated_tokens, 1)
        waves = _plan_waves(
            spark, word_buckets, math.ceil(_TRUNK_WAVES * unscored_fraction)
        )
        partial_sums += [
            materialize(_trunk_scores(unscored_df, model, wave)) for wave in waves
        ]
        sums = materialize_output(
            reduce(DataFrame.union, partial_sums)
            .groupBy("key")
            .agg(*(F.sum(name).alias(name) for name in _SUMS))
        )
    return (
        keyed_docs.drop("text")
        .join(sums, "key")
        .selectExpr(
            "doc_id",
            "n_tokens DIV rows AS n_tokens",
            "n_known DIV rows AS n_known",
            "base_score / rows AS base_score",
            "score / rows AS score",
        )
    )


def _estimate_token_count(texts: DataFrame) -> int:
    return (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_TOKEN)).first()[0] or 0
    ) // _BYTES_PER_TOKEN


def _plan_waves(
    spark: SparkSession, buckets: int, most: int, lanes: int = 1
) -> list[_Wave]:
    """Split the buckets into waves, each large enough to use every core."""
    n_waves = max(
        min(most, buckets, buckets * lanes // spark.sparkContext.defaultParallelism), 1
    )
    return [_Wave(buckets, number, n_waves, lanes) for number in range(n_waves)]


def _grow_wave_branches(
    texts: DataFrame,
    tree: Tree,
    packed_counts: DataFrame,
    word_buckets: int,
    depth: int,
    config: branches.GrowthConfig,
    wave: _Wave,
) -> DataFrame:
    """Train the branches of one wave. Each bucket first looks up the trunk predictions that its states must improve on.

    ``packed_counts`` holds the trunk's counts, partitioned by word into ``word_buckets`` buckets.
    """
    broadcast_tree = texts.sparkSession.sparkContext.broadcast(tree)
    layout = _ngram_layout(texts, depth)

    def build_requests(parcels: pa.Table) -> pa.Table:
        words, *preceding = layout.unpack(parcels)
        states = broadcast_tree.value.descend(preceding, len(words))[0]
        codes, labels = pd.factorize(branches.labels(words, states))
        unique_indices = np.empty(len(labels), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        words = words[unique_indices]
        states = states[unique_indices]
        source_buckets = np.full(len(labels), parcels["bucket"][0].as_py())
        return pa.table(
            _SLOTS.pack(
                broadcast_tree.value.route(words, source_buckets, word_buckets),
                words,
                states,
                source_buckets,
            )
        )

    def look_up_predictions(requests: pa.Table, packed_counts: pa.Table) -> pa.Table:
        words, states, source_buckets = _SLOTS.unpack(requests)
        trunk_counts = _TrunkCounts(broadcast_tree.value, packed_counts)
        codes = trunk_counts.vocabulary.get_indexer(words)
        probs = [
            *trunk_counts.chances(codes, states),
            trunk_counts.chances(codes, states, left_out=1)[1],
        ]
        return pa.table(
            _CHANCES.pack(source_buckets, branches.labels(words, states), *probs)
        )

    def train_bucket(parcels: pa.Table, predictions: pa.Table) -> pa.Table:
        tokens = _assign_trunk_states(broadcast_tree.value, *layout.unpack(parcels))
        trunk_predictions = branches.Predictions(*_CHANCES.unpack(predictions))
        return branches.grow_branches(
            parcels["bucket"][0].as_py(), tokens, trunk_predictions, config
        )

    ngrams = _partition_ngrams_by_branch(texts, tree, depth, wave)
    requests = ngrams.groupBy("bucket").applyInArrow(build_requests, _SLOTS.schema)
    predictions = (
        requests.groupBy("bucket")
        .cogroup(packed_counts.groupBy("bucket"))
        .applyInArrow(look_up_predictions, _CHANCES.schema)
    )
    return (
        ngrams.groupBy("bucket")
        .cogroup(predictions.groupBy("bucket"))
        .applyInArrow(train_bucket, branches.SCHEMA)
    )


def _score_branches(
    texts: DataFrame, model: SuffixTreeModel, wave: _Wave, word_buckets: int
) -> DataFrame:
    """Score one wave's tokens, returning sums per ``key`` and packed rows of unscored tokens with a null ``key``.

    Each bucket caches the trunk's predictions for its training tokens, so only unseen tokens are shuffled to the trunk.
    """
    broadcast_tree = texts.sparkSession.sparkContext.broadcast(model.tree)
    layout = _ngram_layout(texts, model.depth)

    def score_group(
        group_key: tuple[pa.Scalar], ngrams: pa.Table, branch_rows: pa.Table
    ) -> pa.Table:
        tree = broadcast_tree.value
        empty = np.empty(0, np.int64)
        branch_index, sums, unscored = (
            branches.BranchIndex(branch_rows, tree.smoothing),
            [[empty] * 6],
            [[empty] * 3],
        )
        for *ngram_columns, keys in layout.unpack_in_parts(ngrams):
            tokens = _assign_trunk_states(tree, *ngram_columns)
            is_scored, *probs = branch_index.chances(tokens)
            flags = [
                flag.astype(np.int64)
                for flag in (is_scored, is_scored & (tokens.word == _END))
            ]
            key, count, *other_sums = sum_by(keys, *flags, *map(np.log10, probs))
            sums.append([key, count, count, *other_sums])
            unscored.append(
                [values[~is_scored] for values in (tokens.word, tokens.state, keys)]
            )
        (keys, *sums), (words, states, unscored_keys) = (
            map(np.concatenate, zip(*parts)) for parts in (sums, unscored)
        )
        packed_unscored = _TOKENS.pack(
            tree.route(words, unscored_keys + group_key[0].as_py(), word_buckets),
            words,
            states,
            unscored_keys,
        )
        return _union_tables(
            _SCORES.pack(hash_to_bucket(keys, word_buckets), keys, *sums),
            packed_unscored,
        )

    def aggregate_scores(parcels: pa.Table) -> pa.Table:
        return _union_tables(
            _sum_scores_by_key(parcels),
            parcels.drop_columns(["key", *_SUMS]).drop_null(),
        )

    ngrams = _partition_ngrams_by_branch(texts, model.tree, model.depth, wave)
    wave_branches = model.branches.drop("trunk", "depth").where(
        wave.has(F.col("bucket"))
    )
    lanes = F.lit(wave.lanes)
    replicas = explode_first_block(wave_branches, "lane", lanes).unionByName(
        explode_remaining_blocks(wave_branches, "lane", lanes)
    )
    salted_branches = replicas.withColumn(
        "bucket", (F.col("bucket") * lanes + F.col("lane")).cast("int")
    ).drop("lane")
    schema = f"{_SCORES.schema}, word binary, state binary, asker binary"
    results = (
        ngrams.groupBy("bucket")
        .cogroup(salted_branches.groupBy("bucket"))
        .applyInArrow(score_group, schema)
    )
    return results.groupBy("bucket").applyInArrow(
        aggregate_scores, f"{_SUMMED}, {_TOKENS.schema}"
    )


def _trunk_scores(left: DataFrame, model: SuffixTreeModel, wave: _Wave) -> DataFrame:
    """Score one wave of the unscored tokens in ``left`` with the trunk only, summing counts and scores per ``key``."""
    broadcast_tree = left.sparkSession.sparkContext.broadcast(model.tree)

    def score_group(packed_tokens: pa.Table, packed_counts: pa.Table) -> pa.Table:
        keys, *sums = _score_bucket(broadcast_tree.value, packed_tokens, packed_counts)
        return pa.table(_SCORES.pack(hash_to_bucket(keys, wave.buckets), keys, *sums))

    packed_tokens = left.where(wave.has(F.col("bucket")))
    packed_counts = _pack_trunk_counts(model.tree, model.counts, wave)
    partial_sums = (
        packed_tokens.groupBy("bucket")
        .cogroup(packed_counts.groupBy("bucket"))
        .applyInArrow(score_group, _SCORES.schema)
    )
    return partial_sums.groupBy("bucket").applyInArrow(_sum_scores_by_key, _SUMMED)


def _sum_scores_by_key(parcels: pa.Table) -> pa.Table:
    keys, *counts, base_scores, scores = _SCORES.unpack(
        parcels.select(["key", *_SUMS]).drop_null()
    )
    return pa.table(
        sum_by(
            keys, *(count.astype(np.int64) for count in counts), base_scores, scores
        ),
        ["key", *_SUMS],
    )


def _union_tables(*tables: pa.Table | pa.RecordBatch) -> pa.Table:
    """Union tables by column name, filling missing columns with nulls."""
    return pa.concat_tables(map(pa.table, tables), promote_options="default")


def _assign_trunk_states(
    tree: Tree, words: np.ndarray, *preceding: np.ndarray
) -> branches.Tokens:
    states = tree.nearest_kept().take(tree.descend(preceding, len(words))[0])
    return branches.Tokens(
        words, states, tree.depth.take(states), _hash_contexts(preceding, len(words))
    )


def _ngram_layout(texts: DataFrame, depth: int) -> PackedLayout:
    names = [
        "word",
        *(f"back_{distance}" for distance in range(1, depth + 1)),
        *texts.drop("text").columns,
    ]
    return PackedLayout(**dict.fromkeys(names, np.int64))


def _partition_ngrams_by_branch(
    texts: DataFrame, tree: Tree, depth: int, wave: _Wave
) -> DataFrame:
    """Pack one wave's tokens by branch bucket, along with their preceding words and ``key``, if present.

    A token has no branch if all its contexts are in the trunk, or if its deepest trunk state was pruned. Such a token
    is dropped unless it has a ``key`` and so needs a score, in which case any bucket can forward it to the trunk.
    """
    broadcast_tree = texts.sparkSession.sparkContext.broadcast(tree)
    has_key = "key" in texts.columns
    layout = _ngram_layout(texts, depth)

    def pack_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trunk = broadcast_tree.value
        has_no_branches = ~trunk.kept | (trunk.depth == depth)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLAB_BYTES):
                tokens, offsets = _tokenize(batch["text"][chunk])
                preceding = list(_preceding_tokens(tokens, offsets, depth))
                states, branch_hashes = trunk.descend(preceding, len(tokens))
                bucket = remainder(branch_hashes.astype(np.uint32), wave.buckets).view(
                    np.int32
                )
                trunk_only = np.flatnonzero(has_no_branches.take(states))
                bucket[trunk_only] = (
                    _keys_and_salts(batch["key"][chunk], offsets, trunk_only)[1]
                    % wave.buckets
                    if has_key
                    else -1
                )
                selected = np.flatnonzero(wave.has(bucket))
                bucket, *columns = (
                    values.take(selected) for values in (bucket, tokens, *preceding)
                )
                if has_key:
                    keys, salts = _keys_and_salts(
                        batch["key"][chunk], offsets, selected
                    )
                    bucket, columns = bucket * wave.lanes + remainder(
                        salts, wave.lanes
                    ), [*columns, keys]
                yield layout.pack(bucket, *columns)

    return texts.mapInArrow(pack_ngrams, layout.schema)


def _keys_and_salts(
    keys: pa.Array, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document keys and salts for ascending token ``indices``. Salts also vary within a long text."""
    sizes = np.diff(np.searchsorted(indices, offsets))
    keys = np.repeat(keys.to_numpy(), sizes)
    return keys, keys + ((indices - np.repeat(offsets[:-1], sizes)) >> 10)


def _pack_trunk_counts(tree: Tree, counts: DataFrame, wave: _Wave) -> DataFrame:
    """Pack the counts of unpruned trunk states for the buckets of one wave."""
    broadcast_tree = counts.sparkSession.sparkContext.broadcast(tree)

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, states, successor_counts = _STORED_COUNTS.unpack(pa.table(batch))
            salts = np.repeat(
                batch["salt"].to_numpy(),
                pc.binary_length(batch["words"]).to_numpy() // words.itemsize,
            )
            bucket = broadcast_tree.value.route(words, salts, wave.buckets)
            selected = broadcast_tree.value.kept[states] & wave.has(bucket)
            yield _COUNTS.pack(
                bucket[selected],
                words[selected],
                states[selected],
                successor_counts[selected],
            )

    return _replicate_counts_per_salt(tree, counts, wave.buckets).mapInArrow(
        pack_counts, _COUNTS.schema
    )


def _replicate_counts_per_salt(
    tree: Tree, counts: DataFrame, buckets: int
) -> DataFrame:
    """Replicate each word's counts once per salt. Only words in the trunk are frequent enough to need salting."""
    words = tree.context[tree.depth == 1]
    n_salts = tree.spread(words, buckets)
    frequent_words = counts.sparkSession.createDataFrame(
        pa.table({"word": words, "spread": n_salts}).filter(n_salts > 1)
    )
    frequent_counts = counts.join(F.broadcast(frequent_words), "word")
    n_salts_col = F.col("spread")
    replicas = explode_first_block(frequent_counts, "salt", n_salts_col).unionByName(
        explode_remaining_blocks(frequent_counts, "salt", n_salts_col)
    )
    return counts.withColumn("salt", F.lit(0)).unionByName(
        replicas.where("salt > 0").drop("spread")
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offsets into it."""
    # Append a placeholder word to each text, to be overwritten with the end token.
    texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts), *pa.array([". ", " "], texts.type)
    )
    parts = [
        split_words(texts[chunk])[:2] for chunk in slice_by_bytes(texts, _SPLIT_BYTES)
    ]
    tokens = np.concatenate([hashes for hashes, _ in parts]).view(np.int64)
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in parts])
    )
    tokens[offsets[1:] - 1] = _END
    return tokens, offsets


def _preceding_tokens(
    tokens: np.ndarray, offsets: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield the tokens lagged by 1 to ``depth`` positions, padding the start of each text with end tokens."""
    for _ in range(depth):
        tokens = np.roll(tokens, 1)
        tokens[offsets[:-1]] = _END
        yield tokens


def _hash_contexts(preceding: Sequence[np.ndarray], n_tokens: int) -> np.ndarray:
    """Hash the ``preceding`` tokens into a matrix with one row per context length and one column per token."""
    contexts = np.empty((len(preceding), n_tokens), np.uint64)
    for level, words in enumerate(preceding):
        np.add(
            words.view(np.uint64),
            mix64(contexts[level - 1]) if level else 0,
            out=contexts[level],
        )
    return contexts.view(np.int64)


def _find_frequent_contexts(texts: DataFrame, depth: int, share: float) -> Tree:
    """Build a trunk with every context whose relative frequency is at least ``share``, and none below ``share / 2``.

    Each chunk emits the contexts that precede at least ``share / 2`` of its own tokens. A context's omitted counts
    total less than ``share / 2`` of all tokens, so the emitted counts of a frequent context still reach ``share / 2``.
    """

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["depth", "context", "parent", "total"]
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLAB_BYTES):
                tokens, offsets = _tokenize(batch["text"][chunk])
                yield pa.record_batch([[0], [0], [0], [len(tokens)]], names)
                indices = np.arange(len(tokens))
                parents = np.zeros(len(tokens), np.int64)
                for level, words in enumerate(
                    _preceding_tokens(tokens, offsets, depth), 1
                ):
                    contexts = (
                        words[indices] + mix64(parents.view(np.uint64)).view(np.int64)
                        if level > 1
                        else words
                    )
                    codes, unique_contexts = pd.factorize(contexts)
                    totals = np.bincount(codes)
                    parent_by_code = np.empty_like(unique_contexts)
                    parent_by_code[codes] = parents
                    is_frequent = totals >= share / 2 * len(tokens)
                    columns = [
                        np.full(len(unique_contexts), level),
                        unique_contexts,
                        parent_by_code,
                        totals,
                    ]
                    yield pa.record_batch(
                        [column[is_frequent] for column in columns], names
                    )
                    selected = np.flatnonzero(is_frequent[codes])
                    indices = indices[selected]
                    parents = contexts[selected]

    candidates = texts.mapInArrow(
        count_candidates, "depth long, context long, parent long, total long"
    )
    totals = materialize(
        candidates.groupBy("depth", "context", "parent").agg(
            F.sum("total").alias("total")
        )
    )
    n_tokens = totals.where("depth = 0").agg(F.sum("total")).first()[0] or 0
    frequent_contexts = totals.where(
        (F.col("depth") > 0) & (F.col("total") >= share / 2 * n_tokens)
    ).toArrow()
    frequent_contexts = frequent_contexts.sort_by(
        [("depth", "ascending"), ("context", "ascending")]
    )
    levels, context, parent, total = (
        np.append(root, column)
        for root, column in zip([0, 0, 0, n_tokens], frequent_contexts.columns)
    )
    return Tree(
        context,
        pd.Index(context).get_indexer(parent),
        levels,
        total,
        np.ones(len(context), bool),
    )


def _count_successors(texts: DataFrame, tree: Tree) -> DataFrame:
    """Count how often each word follows each trunk state, listing each word's states in ascending order.

    A row packs the entries of several ``words``, or of a single frequent ``word``. That column is null otherwise.

    (word, deepest state) pairs are pre-aggregated per chunk, then merged across chunks with frequent words salted to
    avoid skew. Only then are they shuffled by word, at most one pair per state, and rolled up to the ancestor states.
    """
    buckets = bucket_count(
        texts.sparkSession, int(tree.total[0]), _TOKENS_PER_BUCKET // 2
    )
    broadcast_tree = texts.sparkSession.sparkContext.broadcast(tree)
    n_states = len(tree.context)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLAB_BYTES):
                tokens, offsets = _tokenize(batch["text"][chunk])
                codes, unique_words = pd.factorize(tokens)
                states = broadcast_tree.value.descend(
                    list(
                        _preceding_tokens(
                            tokens, offsets, broadcast_tree.value.depth.max()
                        )
                    ),
                    len(tokens),
                )[0]
                pairs, counts = np.unique(codes * n_states + states, return_counts=True)
                words = unique_words[pairs // n_states]
                states = (pairs % n_states).astype(np.int32)
                yield _COUNTS.pack(
                    broadcast_tree.value.route(words, states, buckets),
                    words,
                    states,
                    counts,
                )

    def merge_partial_counts(parcels: pa.Table) -> pa.Table:
        words, states, counts = _COUNTS.unpack(parcels)
        codes, unique_words = pd.factorize(words)
        pairs, counts = _sum_by_sorted_key(codes * n_states + states, counts)
        words = unique_words[pairs // n_states]
        states = (pairs % n_states).astype(np.int32)
        return pa.table(
            _COUNTS.pack(hash_to_bucket(words, buckets), words, states, counts)
        )

    def roll_up_counts(parcels: pa.Table) -> pa.Table:
        words, states, counts = _COUNTS.unpack(parcels)
        codes, unique_words = pd.factorize(words)
        levels = []
        while len(states):
            levels.append((codes * n_states + states, counts))
            non_root = states > 0
            codes, states, counts = (
                codes[non_root],
                broadcast_tree.value.parent[states[non_root]],
                counts[non_root],
            )
        pairs, counts = _sum_by_sorted_key(*map(np.concatenate, zip(*levels)))
        codes, states = pairs // n_states, (pairs % n_states).astype(np.int32)
        is_frequent = np.isin(
            unique_words, broadcast_tree.value.context[broadcast_tree.value.depth == 1]
        )
        starts, sizes = runs(
            np.where(is_frequent[codes], -1 - codes, codes // _WORDS_PER_ROW)
        )
        word = pa.array(unique_words[codes[starts]], mask=~is_frequent[codes[starts]])
        entries = [
            to_binary_array(lengths_to_offsets(sizes), values)
            for values in (unique_words[codes], states, counts)
        ]
        return pa.table([word, *entries], ["word", "words", "state", "count"])

    pair_counts = (
        texts.mapInArrow(count_pairs, _COUNTS.schema)
        .groupBy("bucket")
        .applyInArrow(merge_partial_counts, _COUNTS.schema)
    )
    return pair_counts.groupBy("bucket").applyInArrow(
        roll_up_counts, "word long, words binary, state binary, count binary"
    )


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ranks, unique_keys = dense_rank(keys)
    return unique_keys, np.bincount(ranks, counts).astype(np.int64)


def _sum_by_state(
    counts: DataFrame, tree: Tree, metrics_fn: Callable, names: list[str]
) -> list[np.ndarray]:
    """Compute the named metrics for each entry with ``metrics_fn(tree, rows, states, counts)`` and sum them by state."""
    broadcast_tree = counts.sparkSession.sparkContext.broadcast(tree)
    n_states = len(tree.context)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), n_states))
        for batch in batches:
            words, states, successor_counts = _STORED_COUNTS.unpack(pa.table(batch))
            word_ids = is_run_start(words).cumsum()
            sums += [
                np.bincount(states, values, n_states)
                for values in metrics_fn(
                    broadcast_tree.value, word_ids, states, successor_counts
                )
            ]
        nonzero_states = np.flatnonzero(sums.any(axis=0))
        yield pack(
            nonzero_states // 1024,
            state=nonzero_states,
            **dict(zip(names, sums[:, nonzero_states])),
        )

    schema = ", ".join(
        [
            "bucket int",
            "state array<long>",
            *(f"{name} array<double>" for name in names),
        ]
    )
    totals = sum_entries(counts.mapInArrow(aggregate_partition, schema)).toArrow()
    return [
        np.bincount(totals["state"], totals[name], n_states).astype(float)
        for name in names
    ]


def _totals_and_distinct_counts(
    tree: Tree, rows: np.ndarray, states: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    return [counts, np.ones(len(counts))]


def _held_out_gains(
    tree: Tree, rows: np.ndarray, states: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return each (word, state) entry's leave-one-out log-likelihood gain over the parent state, in nats."""
    row_keys = rows * len(tree.context)
    parent_indices = np.searchsorted(row_keys + states, row_keys + tree.parent[states])
    probs = counts / (tree.total[0] + tree.kinds[0])
    depths = tree.depth[states]
    for depth in range(1, tree.depth.max() + 1):
        indices = np.flatnonzero(depths == depth)
        parent_weights = tree.smoothing * tree.kinds[states[indices]]
        probs[indices] = (
            counts[indices] - 1 + parent_weights * probs[parent_indices[indices]]
        ) / (tree.total[states[indices]] - 1 + parent_weights)
    return [counts * np.log(probs / probs[parent_indices])]


class _TrunkCounts:
    """The trunk counts of one bucket, indexed by word and state."""

    def __init__(self, tree: Tree, packed_counts: pa.Table) -> None:
        words, states, counts = _COUNTS.unpack(packed_counts)
        codes, unique_words = pd.factorize(words)
        non_root = states > 0
        self.vocabulary = pd.Index(unique_words)
        self._tree = tree
        self._pairs = pd.Index(codes[non_root] * len(tree.context) + states[non_root])
        # Missing keys have index -1, which selects the trailing zero count.
        self._word_counts = np.bincount(
            codes[~non_root], counts[~non_root], len(unique_words) + 1
        )
        self._pair_counts = np.append(counts[non_root], 0)

    def chances(
        self, codes: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's probability under the root and under its state, holding out ``left_out`` occurrences."""
        tree = self._tree
        parent_weights = tree.smoothing * tree.kinds
        base_probs = (self._word_counts[codes] - left_out + 1) / (
            tree.total[0] - left_out + tree.kinds[0] + 1
        )
        probs = np.zeros(len(codes))
        remaining_mass = np.ones(len(codes))
        indices = np.flatnonzero(states)
        states = states[states > 0]
        while len(indices):
            weights = (
                remaining_mass[indices]
                / (tree.total - left_out + parent_weights)[states]
            )
            pair_indices = self._pairs.get_indexer(
                codes[indices] * len(tree.context) + states
            )
            probs[indices] += weights * (self._pair_counts[pair_indices] - left_out)
            remaining_mass[indices] = weights * parent_weights[states]
            states = tree.parent[states]
            indices = indices[states > 0]
            states = states[states > 0]
        return base_probs, probs + remaining_mass * base_probs


def _score_bucket(
    tree: Tree, packed_tokens: pa.Table, packed_counts: pa.Table
) -> list[np.ndarray]:
    """Return one bucket's document keys, their total, known and end token counts, and both scores."""
    trunk_counts = _TrunkCounts(tree, packed_counts)
    partial_sums = [[np.empty(0, np.int64)] * 4 + [np.empty(0)] * 2]
    for words, states, keys in _TOKENS.unpack_in_parts(packed_tokens):
        codes = trunk_counts.vocabulary.get_indexer(words)
        flags = [
            flag.astype(np.int64)
            for flag in (np.ones(len(words)), codes >= 0, words == _END)
        ]
        partial_sums.append(
            sum_by(keys, *flags, *map(np.log10, trunk_counts.chances(codes, states)))
        )
    return list(map(np.concatenate, zip(*partial_sums)))
