"""Rare-word models, stored in a table because their size grows with the corpus.

Rare words are partitioned into *groups*. The shared model predicts a word's group, and that group's
``Maxent`` model predicts the word from the same context. Tokens are shuffled by group for training
and scoring, so a task holds the vocabulary and weights of only one group at a time.
"""

import io
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from reelkin.llm.batches import Ragged
from reelkin.llm.maxent import CONTEXTS, N_CLASSES, BRANCHING_FACTOR, Events, Maxent
from reelkin.operators.joins import spread
from reelkin.workspace import materialize

TOKENS_SCHEMA = "array<struct<group: long, token: binary>>"

_TOKEN_DTYPE = np.dtype([("key", np.uint64), ("features", np.uint32, len(CONTEXTS))])
_MIN_HASH_BITS = 10


class _Group(NamedTuple):
    """Model for one group. Symbol 0 is the unknown word, and symbol ``i + 1`` is ``keys[i]``."""

    keys: np.ndarray
    counts: np.ndarray
    maxent: Maxent

    @classmethod
    def without_words(cls) -> "_Group":
        return cls(
            np.zeros(0, np.uint64),
            np.zeros(1, np.int64),
            Maxent.untrained(np.ones(1), 0),
        )

    @classmethod
    def of_bytes(cls, serialized: bytes) -> "_Group":
        keys, counts, *arrays = np.load(io.BytesIO(serialized)).values()
        return cls(keys, counts, Maxent(*arrays))

    def as_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), self.keys, self.counts, *self.maxent)
        return buffer.getvalue()

    def events(self, tokens: np.ndarray) -> Events:
        indices = self.keys.searchsorted(tokens["key"])
        in_vocab = indices < len(self.keys)
        in_vocab[in_vocab] = self.keys[indices[in_vocab]] == tokens["key"][in_vocab]
        return Events(
            np.where(in_vocab, indices + 1, 0),
            np.ascontiguousarray(tokens["features"].T),
        )


def serialize_tokens(positions: Ragged, keys: np.ndarray, events: Events) -> pa.Array:
    """Serialize the events at ``positions`` and their word ``keys`` as ``TOKENS_SCHEMA``, per text."""
    tokens = np.empty(len(keys), _TOKEN_DTYPE)
    tokens["key"], tokens["features"] = (
        keys,
        events.features.take(positions.values, axis=1).T,
    )
    groups = pa.array(events.symbols.take(positions.values))
    packed = _packed(tokens)
    return positions.as_lists(
        pa.StructArray.from_arrays([groups, packed], ["group", "token"])
    )


def concat_tokens_by_group(token_arrays: list[pa.Array]) -> pa.Table:
    """Merge ``TOKENS_SCHEMA`` arrays into one row per ``group`` with its concatenated ``tokens``."""
    groups, tokens = (
        pa.concat_arrays([array.flatten() for array in token_arrays])
        .sort(by="group")
        .flatten()
    )
    groups, sizes = np.unique(groups.to_numpy(), return_counts=True)
    grouped_tokens = Ragged.of_lengths(
        Ragged.of_bytes(tokens).values, sizes * _TOKEN_DTYPE.itemsize
    )
    return pa.table({"group": groups, "tokens": grouped_tokens.as_binary()})


def fit_group_models(
    grouped_tokens: DataFrame, n_tokens: int, smoothing: float, weights_per_word: int
) -> DataFrame:
    """Train one ``model`` per ``group`` in a single pass over ``concat_tokens_by_group`` output."""

    def train_group(rows: pa.Table) -> pa.Table:
        sorted_tokens = _deserialize_tokens(
            _packed(_deserialize_tokens(rows["tokens"].combine_chunks())).sort()
        )
        keys, counts = np.unique(sorted_tokens["key"], return_counts=True)
        counts = np.append(0, counts)
        hash_bits = max(
            _MIN_HASH_BITS,
            (len(keys) * weights_per_word // BRANCHING_FACTOR).bit_length(),
        )
        classes = np.arange(len(counts)) // BRANCHING_FACTOR % N_CLASSES
        model = _Group(
            keys, counts, Maxent.untrained(counts + smoothing, hash_bits, classes)
        )
        model.maxent.learn(model.events(sorted_tokens))
        return pa.table({"group": rows["group"][:1], "model": [model.as_bytes()]})

    groups = spread(grouped_tokens, "group", n_rows=n_tokens).groupBy("group")
    return materialize(groups.applyInArrow(train_group, "group long, model binary"))


def score_tokens(
    tokens: DataFrame, n_tokens: int, group_models: DataFrame
) -> DataFrame:
    """Return each token's ``row``, training count ``n`` and log10 ``score`` within its group."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_id = model = None
        for batch in batches:
            starts = np.flatnonzero(np.diff(batch["group"].to_numpy(), prepend=-1))
            for start, end in pairwise([*starts, len(batch)]):
                rows = batch[start:end]
                if rows["group"][0].as_py() != group_id:
                    group_id = rows["group"][0].as_py()
                    model = _Group.without_words()
                if rows["model"][0].is_valid:
                    model = _Group.of_bytes(rows["model"][0].as_py())
                    rows = rows[1:]
                if len(rows):
                    events = model.events(_deserialize_tokens(rows["token"]))
                    scores = model.maxent.log10_probabilities(events)
                    counts = model.counts.take(events.symbols)
                    yield pa.record_batch(
                        {"row": rows["row"], "n": counts, "score": scores}
                    )

    combined = spread(
        tokens.unionByName(group_models, allowMissingColumns=True),
        "group",
        n_rows=n_tokens,
    )
    # Spark sorts by a single numeric key much faster than by two columns with many ties in the first.
    models_first = combined.sortWithinPartitions(
        2 * col("group") + isnull("model").cast("long")
    )
    return models_first.mapInArrow(score_batches, "row long, n long, score double")


def _packed(tokens: np.ndarray) -> pa.Array:
    return Ragged(
        tokens.view(np.uint8), np.arange(len(tokens) + 1) * _TOKEN_DTYPE.itemsize
    ).as_binary()


def _deserialize_tokens(tokens: pa.Array) -> np.ndarray:
    return Ragged.of_bytes(tokens).values.view(_TOKEN_DTYPE)
