"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting over linear support vector machines (SVMs). A classifier trained on only two related
languages can focus on the few features that distinguish them. Features are hashed words, byte bigrams and byte
trigrams, weighted by the square root of their relative frequency so that texts of any length have unit L2 norm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from heapq import nsmallest
from itertools import chain, combinations, cycle, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.arrays import runs
from skyledger.llm.documents import broadcast_if_small, prepare_workers, valid_text
from skyledger.llm.words import normalize_texts, slice_by_bytes, split_words, text_bytes
from skyledger.session import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages, grouped by family. Any other language is treated as its own family.
FAMILIES = {
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "germanic": [
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ],
    "indo-iranian": ["bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"],
    "malayo-polynesian": ["id", "jv", "ms", "su", "tl"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "uz"],
    "uralic": ["et", "fi", "hu"],
}

# Limits the broadcast size of a model, since each classifier takes 512 KB.
MAX_CLASSIFIERS = 1000

# Words and byte trigrams are hashed into the lower half of the feature space; byte bigrams index the upper half directly.
_FEATURE_BITS = 17
_FIRST_PAIR = 2**16
_FITTED_SCHEMA = "machine int, weights binary, seen binary"
_LETTER = r"\pL"
_PASSAGE_WORDS = (1, 2, 4, 8, 16, 48)
_MARGIN_TO_LOGIT = 4


class PairwiseClassifier(NamedTuple):
    """A binary classifier for two families, or two languages in ``family``. A positive margin predicts ``first``."""

    family: str | None
    first: str
    second: str


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, pairwise classifiers with their weights, and a mask of the features ``seen`` in training."""

    families: dict[str, list[str]]
    machines: list[PairwiseClassifier]
    weights: np.ndarray
    seen: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for batch in slice_by_bytes(texts) if self.families else []:
            features = _extract_features(texts[batch])
            family_preds, confidence = self._tournament(
                None, list(self.families), features
            )
            confidence *= self._familiarity(features)
            for family_idx, (family, members) in enumerate(self.families.items()):
                rows = np.flatnonzero(family_preds == family_idx)
                lang_preds, lang_confidence = self._tournament(
                    family, members, features.of(family_preds == family_idx)
                )
                languages[batch][rows], scores[batch][rows] = (
                    np.array(members, object)[lang_preds],
                    confidence[rows] * lang_confidence,
                )
        has_no_letters = ~pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        languages[has_no_letters], scores[has_no_letters] = UNDETERMINED, 0
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    def _familiarity(self, features: _SparseMatrix) -> np.ndarray:
        """Return the fraction of each text's byte bigrams seen in training. Margins do not reflect unseen bigrams."""
        frequencies = features._replace(values=features.values**2)
        is_bigram = np.arange(len(self.seen)) >= _FIRST_PAIR
        return frequencies.times(is_bigram & self.seen) / np.maximum(
            frequencies.times(is_bigram), 1e-9
        )

    def _tournament(
        self, family: str | None, classes: list[str], features: _SparseMatrix
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most one-vs-one votes and its minimum pairwise probability, per row.

        Ties are broken by that probability, then by the order of ``classes``.
        """
        votes = np.zeros((len(classes), len(features.lengths)))
        min_probs = np.ones(votes.shape)
        for classifier, weights in zip(self.machines, self.weights):
            if classifier.family == family:
                prob = (1 + np.tanh(features.times(weights) * _MARGIN_TO_LOGIT / 2)) / 2
                for class_idx, class_prob in (
                    (classes.index(classifier.first), prob),
                    (classes.index(classifier.second), 1 - prob),
                ):
                    votes[class_idx] += class_prob > 0.5
                    min_probs[class_idx] = np.minimum(min_probs[class_idx], class_prob)
        predictions = np.argmax(2 * votes + min_probs, axis=0)
        return predictions, min_probs[predictions, np.arange(len(predictions))]


def train(
    labelled: DataFrame,
    families: Mapping[str, list[str]] = FAMILIES,
    rows_per_language: int = 500,
    examples_per_class: int = 8000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    The training set is bounded: up to ``rows_per_language`` distinct texts are sampled by hash and split into passages
    of 1 to 48 words. Each classifier is fitted in its own task on about ``examples_per_class`` passages per class.
    ``cost`` is the SVM's C parameter, which trades off training errors against margin width.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    valid_df = (
        labelled.select("lang", valid_text().alias("text"))
        .filter(F.col("text").rlike(_LETTER))
        .dropna()
    )
    counts_df = valid_df.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    distinct_counts = dict(sorted(counts_df.limit(MAX_CLASSIFIERS + 2).collect()))
    family_by_language = {
        language: f"{family} languages"
        for family, members in families.items()
        for language in members
    }
    family_members = {}
    for language in distinct_counts:
        family_members.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    classifiers = [
        PairwiseClassifier(None, *pair) for pair in combinations(family_members, 2)
    ]
    classifiers += [
        PairwiseClassifier(family, *pair)
        for family, members in family_members.items()
        for pair in combinations(members, 2)
    ]
    if len(classifiers) > MAX_CLASSIFIERS:
        raise ValueError(
            f"These languages need more than {MAX_CLASSIFIERS} machines; group more of them into families."
        )

    weights = np.zeros((len(classifiers), 2**_FEATURE_BITS), np.float32)
    seen = np.full(2**_FEATURE_BITS, not classifiers)
    if classifiers:
        passages_df = _sample_passages(
            valid_df, distinct_counts, rows_per_language, examples_per_class
        )
        examples_df = passages_df.join(
            _build_training_assignments(
                spark, classifiers, family_members, examples_per_class
            ),
            "lang",
        ).filter("rank < quota")
        fitted_df = examples_df.groupBy("machine").applyInArrow(
            lambda group: _fit_svm(group, cost), _FITTED_SCHEMA
        )
        for row in fitted_df.collect():
            weights[row.machine] = np.frombuffer(row.weights, np.float32)
            seen |= np.frombuffer(row.seen, bool)
    return LanguageModel(family_members, classifiers, weights, seen)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    The score is the product of both stages' confidences and the fraction of byte bigrams seen in training. A mix of
    known languages therefore scores about 0.25 or more, and an unknown script about 0. A text that is null or has no
    letters is labelled ``und`` with score 0, as is every text if the model has no languages.
    """
    predictions_df = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.15
) -> DataFrame:
    """Keep the rows whose ``identify_languages`` score is above ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so in that case only rows without any letters are dropped.
    """
    if not model.families:
        return docs.filter(valid_text().rlike(_LETTER))
    return docs.filter(_predict_language(docs.sparkSession, model)["score"] > min_score)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    return F.arrow_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )(valid_text())


class _SparseMatrix(NamedTuple):
    """A row-major sparse matrix, stored as the entry count of each row and the column index and value of each entry."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def of(self, row_mask: np.ndarray) -> _SparseMatrix:
        """Select rows with a boolean mask."""
        entry_mask = np.repeat(row_mask, self.lengths)
        return _SparseMatrix(
            self.lengths[row_mask], self.columns[entry_mask], self.values[entry_mask]
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per column."""
        products = np.zeros(len(self.lengths))
        is_nonempty = self.lengths > 0
        starts = np.cumsum(self.lengths) - self.lengths
        products[is_nonempty] = np.add.reduceat(
            self.values * vector.take(self.columns), starts[is_nonempty]
        )
        return products

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row of the original."""
        return np.bincount(
            self.columns,
            self.values * np.repeat(vector, self.lengths),
            2**_FEATURE_BITS,
        )


def _extract_features(texts: pa.Array) -> _SparseMatrix:
    space, separator = (pa.scalar(literal, pa.large_string()) for literal in (" ", ""))
    padded = pc.binary_join_element_wise(
        space, normalize_texts(texts), space, separator
    )
    data, offsets = text_bytes(padded)
    row_keys = (np.arange(len(texts)) << _FEATURE_BITS).astype(
        np.uint32 if len(texts) < 2**15 else np.uint64
    )
    byte_row_keys = np.repeat(row_keys, np.diff(offsets))
    data_u32 = data.astype(np.uint32)
    is_space = data == 32
    # Skip n-grams with two consecutive spaces: they are uninformative and include every n-gram that spans two texts.
    bigrams = data_u32[:-1] << 8 | data_u32[1:]
    is_valid = ~(is_space[:-1] & is_space[1:])
    words = split_words(padded)
    keys = [
        np.repeat(row_keys, np.diff(words.offsets)) | words.hashes.astype(np.uint16)
    ]
    trigrams = (bigrams[:-1] << 8 | data_u32[2:]) * np.uint32(2654435761) >> 16
    keys += [
        (byte_row_keys[:-1] | _FIRST_PAIR | bigrams)[is_valid],
        (byte_row_keys[:-2] | trigrams)[is_valid[:-1] & is_valid[1:]],
    ]
    keys = np.sort(np.concatenate(keys))
    starts, counts = runs(keys)
    rows, columns = np.divmod(keys[starts].astype(np.int64), 2**_FEATURE_BITS)
    frequencies = counts / np.bincount(rows, counts, len(texts))[rows]
    return _SparseMatrix(
        np.bincount(rows, minlength=len(texts)),
        columns,
        np.sqrt(frequencies, dtype=np.float32),
    )


def _sample_passages(
    valid_df: DataFrame,
    distinct_counts: dict[str, int],
    max_texts: int,
    max_passages: int,
) -> DataFrame:
    """Sample up to ``max_passages`` passages per language, each with a pseudorandom ``rank``.

    Only about ``max_texts`` texts per language are shuffled.
    """
    population_size = F.map_from_arrays(
        F.lit(list(distinct_counts)), F.lit(list(distinct_counts.values()))
    )[F.col("lang")]
    sampled_df = valid_df.filter(
        F.pmod(F.xxhash64("text"), population_size) < max_texts
    ).distinct()

    def sample_by_hash(count: int, texts: Iterable[str]) -> list[str]:
        return nsmallest(
            count, set(texts), key=lambda text: xxhash.xxh64_intdigest(text.encode())
        )

    def build_passages(group: pa.Table) -> pa.Table:
        passages = sample_by_hash(
            max_passages,
            chain.from_iterable(
                map(
                    _split_passages,
                    sample_by_hash(max_texts, group["text"].to_pylist()),
                )
            ),
        )
        language = pa.repeat(group["lang"][0], len(passages))
        return pa.table(
            {"lang": language, "rank": np.arange(len(passages)), "text": passages}
        )

    return sampled_df.groupBy("lang").applyInArrow(
        build_passages, "lang string, rank long, text string"
    )


def _split_passages(content: str) -> list[str]:
    """Split a text into passages of varying length, so that the classifiers also learn to handle short inputs."""
    words = content.split()
    boundaries = [0]
    lengths = cycle(_PASSAGE_WORDS)
    while boundaries[-1] < len(words):
        boundaries.append(boundaries[-1] + next(lengths))
    return [" ".join(words[start:end]) for start, end in pairwise(boundaries)]


def _build_training_assignments(
    spark: SparkSession,
    classifiers: list[PairwiseClassifier],
    family_members: dict[str, list[str]],
    examples_per_class: int,
) -> DataFrame:
    """Map each language to the classifiers it trains, with its class label and passage quota for each."""
    assignments = []
    for classifier_idx, classifier in enumerate(classifiers):
        for class_name, label in ((classifier.first, 1), (classifier.second, -1)):
            languages = (
                [class_name] if classifier.family else family_members[class_name]
            )
            assignments += [
                (
                    language,
                    classifier_idx,
                    label,
                    -(-examples_per_class // len(languages)),
                )
                for language in languages
            ]
    schema = StructType.fromDDL("lang string, machine int, side int, quota int")
    return broadcast_if_small(
        create_local_df(spark, assignments, schema), len(assignments)
    )


def _fit_svm(examples: pa.Table, cost: float) -> pa.Table:
    """Fit a linear SVM with Newton's method, minimising ``||w||^2 / 2`` plus ``cost`` times the squared hinge loss."""
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    features = _extract_features(examples["text"].combine_chunks())
    labels = examples["side"].to_numpy()

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost
            * np.square(np.maximum(1 - labels * features.times(weights), 0)).sum()
        )

    weights, initial_grad_norm = np.zeros(2**_FEATURE_BITS), None
    for _ in range(30):
        slack = 1 - labels * features.times(weights)
        support_vectors = features.of(slack > 0)
        gradient = weights - 2 * cost * support_vectors.transposed_times(
            (labels * slack)[slack > 0]
        )
        initial_grad_norm = initial_grad_norm or np.linalg.norm(gradient)
        if np.linalg.norm(gradient) <= 1e-3 * initial_grad_norm:
            break
        step = _solve_conjugate_gradient(
            lambda vector: vector
            + 2
            * cost
            * support_vectors.transposed_times(support_vectors.times(vector)),
            -gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    fitted = {
        "weights": weights.astype(np.float32),
        "seen": np.bincount(features.columns, minlength=len(weights)) > 0,
    }
    return pa.table(
        {
            "machine": examples["machine"][:1],
            **{name: [value.tobytes()] for name, value in fitted.items()},
        }
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system with the conjugate gradient method, to a relative residual of 0.1."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = rhs.copy()
    residual_sq = residual @ residual
    while residual_sq > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        residual_sq, prev_residual_sq = residual @ residual, residual_sq
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution
