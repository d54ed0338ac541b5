"""A linear document classifier over hashed bag-of-words and text shape features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, first, length, lit, xxhash64

from reelkin.llm.batches import Ragged, Words, classify_characters, map_text_batches
from reelkin.llm.documents import select_id_and_text
from reelkin.workspace import materialize, release

N_FEATURES = 1 << 20

# Each text shape metric is a fraction and activates one binary feature per bin edge it exceeds.
SHAPE_BIN_EDGES = (
    0.005,
    0.01,
    0.02,
    0.04,
    0.07,
    0.1,
    0.15,
    0.2,
    0.3,
    0.4,
    0.5,
    0.6,
    0.7,
    0.8,
    0.9,
)
_N_SHAPE_FEATURES = 1 << 8

# A feature is selected only if the absolute z-score of its association with the label exceeds this.
MIN_Z_SCORE = 3.0
L1_PENALTY = 0.5
EPOCHS = 12
MIN_STEPS = 300
BATCH_SIZE = 512


class SampleLimits(NamedTuple):
    """Upper limits on the training sample's document count and total feature count."""

    documents: int = 30_000
    features: int = 8_000_000


class Classifier(NamedTuple):
    """A logistic regression model. ``prior`` is the log odds of the label in the training set."""

    weights: np.ndarray
    bias: float
    prior: float

    def log_odds(self, features: Ragged) -> np.ndarray:
        """Return the log odds of the positive class for each document."""
        return features.holding(self.weights[features.values]).sums() + self.bias


def extract_features(texts: pa.Array) -> Ragged:
    """Return the indices of the active binary features for each text."""
    data = Ragged.of_bytes(texts)
    words = Words.alphanumeric(data)
    buckets = words.hashes() % (N_FEATURES - _N_SHAPE_FEATURES) + _N_SHAPE_FEATURES
    word_features = words.each(buckets.astype(np.int64)).distinct()

    classes = classify_characters(data.values, _classify_character)
    is_repeat = np.diff(words.codes.values, prepend=-1) == 0
    is_repeat[words.codes.offsets[:-1][words.codes.lengths > 0]] = False
    sizes = words.ends - words.starts
    fractions = [
        *(_fraction_per_row(data, classes == char_class) for char_class in range(1, 6)),
        *(
            _fraction_per_row(words.codes, mask)
            for mask in (is_repeat, sizes <= 3, sizes > 12)
        ),
        1 - word_features.lengths / np.maximum(words.codes.lengths, 1),
    ]
    shape_mask = (np.column_stack(fractions)[:, :, None] > SHAPE_BIN_EDGES).reshape(
        len(texts), -1
    )
    rows, shape_features = np.nonzero(shape_mask)
    features = np.insert(
        word_features.values, word_features.offsets[rows], shape_features
    ).astype(np.int32)
    return Ragged.of_lengths(features, word_features.lengths + shape_mask.sum(axis=1))


def fit_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    limits: SampleLimits = SampleLimits(),
) -> list[Classifier]:
    """Fit one classifier per column in ``label_cols``. ``labels`` holds 0 or 1 by ``doc_id``.

    Documents are sampled deterministically by hash. Identical texts are deduplicated and their
    labels averaged, and null labels are ignored. With no labels, a classifier predicts even odds.
    """
    label_means = [avg(col(name).cast("double")).alias(name) for name in label_cols]
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        *label_means
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        limits.documents
    )
    labeled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        features = extract_features(batch["text"]).as_binary()
        return {
            "features": features,
            **{name: batch[name] for name in ("digest", *label_cols)},
        }

    schema = ", ".join(
        ["features binary, digest long", *(f"{name} double" for name in label_cols)]
    )
    features_df = map_text_batches(
        labeled_docs.withColumn("digest", xxhash64("text")), featurize_batch, schema
    )
    features_df = features_df.groupBy("digest").agg(
        first("features").alias("features"), *label_means
    )
    features_df = materialize(features_df)

    sizes = features_df.select("digest", length("features").alias("size")).orderBy(
        "digest"
    )
    sizes = sizes.limit(limits.documents).toArrow()
    n_examples = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), 4 * limits.features, "right"
    )
    in_sample = (
        col("digest") <= sizes["digest"][n_examples - 1].as_py()
        if n_examples
        else lit(False)
    )
    examples = features_df.where(in_sample).toArrow().sort_by("digest")
    release(features_df)

    feature_bytes = Ragged.of_bytes(examples["features"].combine_chunks())
    features = Ragged(feature_bytes.values.view(np.int32), feature_bytes.offsets // 4)
    return [fit_logistic(features, examples[name].to_numpy()) for name in label_cols]


def fit_logistic(features: Ragged, labels: np.ndarray) -> Classifier:
    """Fit an L1-regularized logistic regression with proximal AdaGrad, ignoring NaN labels."""
    labeled_rows = np.flatnonzero(~np.isnan(labels))
    base_rate = (labels[labeled_rows].sum() + 0.5) / (len(labeled_rows) + 1)
    prior = float(np.log(base_rate / (1 - base_rate)))
    batch_rows = np.array_split(labeled_rows, max(1, len(labeled_rows) // BATCH_SIZE))
    selected = _select_features(features, labels, batch_rows, base_rate)

    # The bias is an extra feature that is always active and is not regularized.
    index_map = np.full(N_FEATURES, -1, np.int32)
    index_map[selected] = np.arange(len(selected))
    batches = [features.take(rows) for rows in batch_rows]
    batches = [
        b.holding(index_map[b.values]).where(index_map[b.values] >= 0) for b in batches
    ]
    weights = np.append(np.zeros(len(selected)), prior)
    grad_sq_sum = np.ones(len(selected) + 1)
    penalties = np.append(np.full(len(selected), L1_PENALTY / len(batch_rows)), 0)
    for step in range(max(MIN_STEPS, EPOCHS * len(batch_rows))):
        batch, rows = (
            batches[step % len(batch_rows)],
            batch_rows[step % len(batch_rows)],
        )
        errors = (
            sigmoid(Classifier(weights, weights[-1], prior).log_odds(batch))
            - labels[rows]
        )
        feature_grad = np.bincount(
            batch.values, np.repeat(errors, batch.lengths), len(selected)
        )
        gradient = np.append(feature_grad, errors.sum())
        grad_sq_sum += gradient**2
        learning_rates = 1 / np.sqrt(grad_sq_sum)
        weights -= learning_rates * gradient
        weights -= np.clip(
            weights, -learning_rates * penalties, learning_rates * penalties
        )

    full_weights = np.zeros(N_FEATURES, np.float32)
    full_weights[selected] = weights[:-1]
    return Classifier(full_weights, float(weights[-1]), prior)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the logistic function."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _select_features(
    features: Ragged, labels: np.ndarray, batch_rows: list[np.ndarray], base_rate: float
) -> np.ndarray:
    doc_freq = np.zeros(N_FEATURES)
    residuals = np.zeros(N_FEATURES)
    for rows in batch_rows:
        batch = features.take(rows)
        np.add.at(doc_freq, batch.values, 1.0)
        np.add.at(
            residuals, batch.values, np.repeat(labels[rows] - base_rate, batch.lengths)
        )
    variance = (
        doc_freq
        * (1 - doc_freq / max(1, sum(map(len, batch_rows))))
        * base_rate
        * (1 - base_rate)
    )
    return np.flatnonzero(
        (doc_freq > 1) & (variance > 0) & (residuals**2 > MIN_Z_SCORE**2 * variance)
    )


def _classify_character(character: str) -> int:
    """Return 1-5 for uppercase, digit, newline, punctuation or symbol, and 0 for anything else."""
    matches = (
        character.isupper(),
        character.isdigit(),
        character == "\n",
        character in ".,;:'\"-",
    )
    if True in matches:
        return matches.index(True) + 1
    return 0 if character.isalpha() or character.isspace() else 5


def _fraction_per_row(rows: Ragged, mask: np.ndarray) -> np.ndarray:
    return rows.where(mask).lengths / np.maximum(rows.lengths, 1)
