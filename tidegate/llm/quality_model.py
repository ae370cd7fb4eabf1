"""A document quality classifier trained on graded ratings.

Features are hashed: the presence of each word and word prefix, and the frequency of consecutive
repeated words and of each word-suffix shape, such as ``aa,`` or ``A!!``. An ordinal regression
model predicts an expected grade and the probability of reaching a target grade. That probability
is used to select documents.

Edge cases: null or blank text has no features and is never selected. Ratings without an id, a grade
or a matching document are ignored; if a document has several, the lowest is used. With fewer than
two distinct grades, training is skipped and every text gets the only grade, or 0 if there is none.
Each row is scored independently and without truncation. An empty table produces no rows. Other
columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm import ordinal
from tidegate.llm.batches import to_list_array, map_column
from tidegate.llm.ordinal import SparseRows, tail_probabilities
from tidegate.llm.words import TokenizedTexts, fold_alphanumeric
from tidegate.operators.ordering import top_row_per_key
from tidegate.storage import materialize

_STEM_LETTERS, _SHAPE_LETTERS = 4, 3

# Feature value of a shape shared by every word in a text. Word features have the value 1.
_SHAPE_WEIGHT = 8
_ECHO_COLUMN = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a quality model.

    Attributes:
        sample_size: Maximum number of rated documents to sample at random.
        max_features: Cap on total non-zero features. The sample shrinks to fit, bounding memory.
        hash_bits: Number of feature hash bits. The model has ``2 ** hash_bits`` weights.
        sparsity: L1 regularisation strength.
        steps: Number of optimisation steps.
    """

    sample_size: int = 20_000
    max_features: int = 6_000_000
    hash_bits: int = 20
    sparsity: float = 3.0
    steps: int = 100


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class QualityModel:
    """Fitted feature ``weights`` and the ``thresholds`` between ascending ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> QualityModel:
    """Train a model on ``ratings`` (``doc_id`` and a numeric ``grade``, where higher is better)."""
    sampled_ratings = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.sample_size)
    )
    rated_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    featurize = partial(_extract_feature_arrays, bits=config.hash_bits)
    features = map_column(
        rated_docs, "text", featurize, "columns array<int>, values array<float>"
    )
    deduplicated = materialize(
        top_row_per_key(features, ["doc_id"], ["columns"]), "examples"
    )
    examples = (
        _limit_to_feature_budget(deduplicated, config.max_features)
        .toArrow()
        .sort_by("doc_id")
    )

    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    width = 1 << config.hash_bits
    if len(grades) < 2:
        return QualityModel(
            np.zeros(width, np.float32), np.empty(0), np.append(grades, 0)[:1]
        )
    rows = SparseRows(
        np.append(0, np.cumsum(pc.list_value_length(examples["columns"]).to_numpy())),
        *(pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")),
    )
    return QualityModel(
        *ordinal.fit(rows, labels, width, config.sparsity, config.steps), grades
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    ``tail_probability`` is the probability of at least ``min_grade``, which defaults to the highest
    grade. A non-blank document is kept if that probability is at least ``min_probability``.
    """
    target = np.searchsorted(
        model.grades, model.grades[-1] if min_grade is None else min_grade
    )

    def grade_batch(texts: pa.Array) -> list[np.ndarray]:
        rows = _extract_features(texts, len(model.weights).bit_length() - 1)
        cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        tail_probs = tail_probabilities(rows.times(model.weights), cutpoints)
        is_selected = (tail_probs[:, target] >= min_probability) & (
            np.diff(rows.bounds) > 0
        )
        return [-np.diff(tail_probs) @ model.grades, tail_probs[:, target], is_selected]

    output_schema = "expected_grade double, tail_probability double, kept boolean"
    return map_column(docs.select("doc_id", "text"), "text", grade_batch, output_schema)


def _limit_to_feature_budget(examples: DataFrame, max_features: int) -> DataFrame:
    """Downsample ``examples`` in hash order to at most ``max_features`` features in total."""
    sort_key = F.xxhash64("doc_id")
    sizes = np.array(
        sorted(examples.select(sort_key, F.size("columns")).collect())
    ).reshape(-1, 2)
    excess_keys = sizes[np.cumsum(sizes[:, 1]) > max_features, 0]
    return (
        examples.filter(sort_key < int(excess_keys[0]))
        if len(excess_keys)
        else examples
    )


def _normalize_shape_char(character: str) -> str:
    if character.isalnum():
        return "0" if character.isdigit() else "A" if character.isupper() else "a"
    return character.strip()


def _extract_features(texts: pa.Array, bits: int) -> SparseRows:
    def pack_keys(tokens: TokenizedTexts, hashes: np.ndarray, kind: int) -> np.ndarray:
        """Pack row and column into one integer. The lowest bit is 1 for shapes and 0 for words."""
        rows = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
        return (
            rows << bits | (hashes >> np.uint64(65 - bits)).view(np.int64) << 1 | kind
        )

    words = TokenizedTexts(texts, fold_alphanumeric)
    shapes = TokenizedTexts(texts, _normalize_shape_char)
    prefixes = words.hashes_of(
        words.starts, np.minimum(words.ends, words.starts + _STEM_LETTERS)
    )
    suffixes = shapes.hashes_of(
        np.maximum(shapes.starts, shapes.ends - _SHAPE_LETTERS), shapes.ends
    )
    word_keys = pack_keys(words, words.hashes(), 0)
    repeat_keys = (
        word_keys[1:][word_keys[1:] == word_keys[:-1]] >> bits << bits | _ECHO_COLUMN
    )
    keys = (
        word_keys,
        pack_keys(words, ~prefixes, 0),
        pack_keys(shapes, suffixes, 1),
        repeat_keys,
    )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = unique_keys >> bits
    columns = unique_keys & (1 << bits) - 1
    frequencies = counts / np.diff(shapes.bounds)[rows]
    values = np.where(columns & 1, _SHAPE_WEIGHT * np.sqrt(frequencies), 1).astype(
        np.float32
    )
    return SparseRows(np.searchsorted(rows, np.arange(len(texts) + 1)), columns, values)


def _extract_feature_arrays(texts: pa.Array, bits: int) -> list[pa.Array]:
    offsets, columns, values = _extract_features(texts, bits)
    return [
        to_list_array(columns.astype(np.int32), offsets),
        to_list_array(values, offsets),
    ]
