"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

A symbol is predicted by two decisions that select its class, followed by the decisions on its path
in that class's Huffman tree. Each softmax therefore has ``BRANCHING_FACTOR`` outcomes regardless of
vocabulary size (Goodman, "Classes for fast maximum entropy training", 2001). A decision's logits
are a fixed bias plus one weight row per context feature. Rows are indexed by feature hashing
(Mikolov et al., "Strategies for training large scale neural network language models", 2011).
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from reelkin.llm.batches import Ragged, splitmix64, chunk_slices

BRANCHING_FACTOR = 32
N_CLASSES = BRANCHING_FACTOR * BRANCHING_FACTOR

# Source and lookback distances of each feature: bigram, trigram, two skip-grams, and the previous
# class, which remains informative after a rare or unknown symbol.
CONTEXTS = (
    ("symbol", (1,)),
    ("symbol", (1, 2)),
    ("symbol", (2,)),
    ("symbol", (3,)),
    ("class", (1,)),
)

BATCH_TOKENS = 1_024
LEARNING_RATE = 2.0
# Added to a row's update count to limit the step size for a feature seen only once.
DAMPING = 100.0
# Caps a row's update per batch, as a multiple of the mean error, even if all tokens share the row.
MAX_UPDATE = 2.0
# Caps the absolute contribution of the context to a logit, which keeps every probability above 0.
MAX_EFFECT = 12.0

_ROW_BYTES = 4 * BRANCHING_FACTOR
# Chunk sizes, in tokens and in decisions, that keep the working set in the CPU cache.
_CACHE_CHUNK_TOKENS = 16_384
_CACHE_CHUNK_DECISIONS = 320
_MAX_DISTANCE = max(max(distances) for _, distances in CONTEXTS)


class Events(NamedTuple):
    """Target symbols, each with one hash per context feature."""

    symbols: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, symbols: Ragged, classes: np.ndarray | None = None) -> "Events":
        """Build one event per symbol. Contexts never cross text boundaries.

        By default, each symbol is its own class.
        """
        values = symbols.values
        sources = {"symbol": values, "class": values if classes is None else classes}
        context_lengths = np.full(len(values), _MAX_DISTANCE, np.uint8)
        for position in range(_MAX_DISTANCE):
            context_lengths[
                symbols.offsets[:-1][symbols.lengths > position] + position
            ] = position
        seeds = splitmix64(np.arange(len(CONTEXTS)))
        features = np.empty((len(CONTEXTS), len(values)), np.uint32)
        for chunk in chunk_slices(len(values), _CACHE_CHUNK_TOKENS):
            lagged = np.empty(chunk.stop - chunk.start, np.int64)
            for feature_idx, (source, distances) in enumerate(CONTEXTS):
                context_hash = seeds[feature_idx]
                for distance in distances:
                    shifted = sources[source][
                        max(0, chunk.start - distance) : chunk.stop
                    ][:-distance]
                    lagged[len(lagged) - len(shifted) :] = shifted
                    lagged[context_lengths[chunk] < distance] = -1
                    context_hash = splitmix64(context_hash + lagged.view(np.uint64))
                features[feature_idx, chunk] = context_hash >> 32
        return cls(values, features)

    def batches(self, size: int = BATCH_TOKENS) -> Iterator["Events"]:
        """Yield consecutive batches of at most ``size`` events."""
        for chunk in chunk_slices(len(self.symbols), size):
            yield Events(self.symbols[chunk], self.features[:, chunk].copy())


class Maxent(NamedTuple):
    """The parameters and softmax tree of a maximum-entropy model.

    The number of rows in ``weights`` is a power of two, and ``updates`` counts each row's gradient
    updates. ``biases`` has one row per decision and one cell per outcome. ``leaves`` holds the flat
    index of the cell that leads to each symbol, and ``parents`` does the same for each decision.
    """

    biases: np.ndarray
    leaves: np.ndarray
    parents: np.ndarray
    weights: np.ndarray
    updates: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, hash_bits: int, classes: np.ndarray | None = None
    ) -> "Maxent":
        """Create a model that predicts symbols in proportion to ``masses`` in every context."""
        tree = _build_softmax_tree(
            masses, np.arange(len(masses)) if classes is None else classes
        )
        n_rows = 1 << hash_bits
        return cls(
            *tree, np.zeros((n_rows, BRANCHING_FACTOR), np.float32), np.zeros(n_rows)
        )

    def __reduce__(self) -> tuple:
        return _build_aligned_model, tuple(self)

    def copy(self) -> "Maxent":
        """Return a copy that can be trained without modifying this model."""
        return self._replace(
            weights=_aligned_copy(self.weights), updates=_aligned_copy(self.updates)
        )

    def log10_probabilities(self, events: Events) -> np.ndarray:
        """Return the log10 probability of each symbol given its context."""
        log_probs = [np.empty(0)]
        softmax = _Softmax(self, 2 * _CACHE_CHUNK_DECISIONS)
        buffer = _aligned_empty((softmax.size, BRANCHING_FACTOR), np.float32)
        row_starts = np.arange(0, buffer.size, BRANCHING_FACTOR)
        for batch in events.batches(_CACHE_CHUNK_TOKENS // 2):
            event_indices, cells = map(np.concatenate, self._levels(batch.symbols))
            decisions, rows, outcomes = self._decisions(batch, event_indices, cells)
            target_scores, totals = np.empty((2, len(cells)), np.float32)
            for chunk in chunk_slices(len(cells), softmax.size):
                scores = buffer[: chunk.stop - chunk.start]
                softmax.fill(scores, totals[chunk], decisions[chunk], rows[:, chunk])
                scores.take(
                    row_starts[: len(scores)] + outcomes[chunk],
                    None,
                    target_scores[chunk],
                    "clip",
                )
            log_probs.append(
                np.bincount(event_indices, np.log10(target_scores / totals))
            )
        return np.concatenate(log_probs)

    def learn(self, events: Events) -> None:
        """Run one epoch of mini-batch SGD in place, with a decaying learning rate per row."""
        order = np.random.default_rng(0).permutation(len(events.symbols))
        shuffled = Events(
            events.symbols.take(order), events.features.take(order, axis=1)
        )
        trainer, (event_indices, cells) = _MiniBatchTrainer(self), self._levels(
            shuffled.symbols
        )
        batch_starts = np.arange(0, len(order) + BATCH_TOKENS, BATCH_TOKENS)
        for bounds in zip(
            *(
                pairwise(level.searchsorted(batch_starts).tolist())
                for level in event_indices
            )
        ):
            batch = (
                _concat_level_slices(levels, bounds)
                for levels in (event_indices, cells)
            )
            trainer.step(*self._decisions(shuffled, *batch))

    def _levels(self, symbols: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Traverse from the leaves to the root, returning each level's event indices and cells."""
        event_indices = [np.arange(len(symbols))]
        cells = [self.leaves.take(symbols)]
        while len(below_root := (cells[-1] >= BRANCHING_FACTOR).nonzero()[0]):
            event_indices.append(event_indices[-1].take(below_root))
            cells.append(
                self.parents.take(cells[-1].take(below_root) // BRANCHING_FACTOR)
            )
        return event_indices, cells

    def _decisions(
        self, events: Events, event_indices: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the decision, weight rows and outcome for each cell on an event's tree path."""
        decisions = cells // BRANCHING_FACTOR
        rows = events.features.take(event_indices, axis=1)
        rows += decisions
        rows &= len(self.weights) - 1
        return (
            decisions.astype(np.intp),
            rows,
            (cells - decisions * BRANCHING_FACTOR).astype(np.intp),
        )


def _concat_level_slices(
    levels: list[np.ndarray], bounds: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return np.concatenate(
        [level[start:end] for level, (start, end) in zip(levels, bounds)]
    )


def _build_softmax_tree(
    masses: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build ``biases``, ``leaves`` and ``parents``, with a unique path per positive-mass symbol."""
    class_masses = np.bincount(classes, masses, N_CLASSES).reshape(
        BRANCHING_FACTOR, BRANCHING_FACTOR
    )
    outcome_masses = [class_masses.sum(axis=1), class_masses]
    n_decisions = BRANCHING_FACTOR + 1
    n_symbols = len(masses)
    # The parent cell of each node: symbols first, then decisions.
    cells = np.zeros(
        n_symbols + n_decisions + n_symbols // (BRANCHING_FACTOR - 1) + N_CLASSES,
        np.uint32,
    )
    cells[n_symbols + 1 : n_symbols + n_decisions] = np.arange(BRANCHING_FACTOR)
    symbols_by_class = np.split(
        np.argsort(classes, kind="stable"), np.cumsum(np.bincount(classes))[:-1]
    )
    for class_id, nodes in enumerate(symbols_by_class):
        nodes = nodes[masses[nodes] > 0]
        mass = masses[nodes]
        while len(nodes) > 1:
            order = np.argsort(mass, kind="stable")
            nodes, mass = nodes[order], mass[order]
            # Only the first merge may have fewer than BRANCHING_FACTOR children. Nodes with less
            # mass than the next new parent are merged in a single pass.
            n_children = (len(nodes) - 2) % (BRANCHING_FACTOR - 1) + 2
            n_new = (
                1
                if n_children < BRANCHING_FACTOR
                else mass.searchsorted(mass[:BRANCHING_FACTOR].sum())
                // BRANCHING_FACTOR
            )
            merged = np.zeros((n_new, BRANCHING_FACTOR))
            n_merged = n_new * n_children
            merged[:, :n_children] = mass[:n_merged].reshape(n_new, n_children)
            cells[nodes[:n_merged]] = n_decisions * BRANCHING_FACTOR + np.arange(
                n_merged
            )
            nodes = np.append(
                nodes[n_merged:], n_symbols + n_decisions + np.arange(n_new)
            )
            mass = np.append(mass[n_merged:], merged.sum(axis=1))
            outcome_masses.append(merged)
            n_decisions += n_new
        cells[nodes] = BRANCHING_FACTOR + class_id
    with np.errstate(divide="ignore"):
        biases = np.log(np.vstack(outcome_masses, dtype=np.float32))
    return biases, cells[:n_symbols], cells[n_symbols : n_symbols + n_decisions]


def _aligned_empty(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a cache-aligned array, so that each row spans two cache lines instead of three."""
    buffer = np.empty(
        math.prod(shape) * np.dtype(dtype).itemsize + _ROW_BYTES, np.uint8
    )
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _ROW_BYTES)


def _aligned_copy(array: np.ndarray) -> np.ndarray:
    # An unpickled array has its own copy of the dtype, which makes ``np.add.at`` many times slower.
    copy = _aligned_empty(array.shape, array.dtype.type)
    copy[...] = array
    return copy


def _build_aligned_model(*arrays: np.ndarray) -> Maxent:
    return Maxent(*map(_aligned_copy, arrays))


class _Softmax:
    """Computes unnormalized softmax scores for up to ``size`` decisions in a cache-sized buffer."""

    def __init__(self, model: Maxent, size: int):
        self.size = size
        self._weights = model.weights
        self._biases = model.biases
        self._memory = _aligned_empty(
            ((len(CONTEXTS) + 1) * size, BRANCHING_FACTOR), np.float32
        )
        self._full = self._tables(size)
        self._limits = [
            np.array(limit, np.float32) for limit in (-MAX_EFFECT, MAX_EFFECT)
        ]

    def fill(
        self,
        scores: np.ndarray,
        totals: np.ndarray,
        decisions: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Fill ``scores`` and their ``totals`` in place, and return the weights of ``rows``.

        The result is a view of an internal buffer and is only valid until the next call. Indices
        are always in range; the ``clip`` mode only stops ``take`` from copying its output.
        """
        buffers = self._full if len(scores) == self.size else self._tables(len(scores))
        weights, logits, *remaining_weights, biases = buffers
        self._weights.take(rows, 0, weights, "clip")
        for feature_weights in remaining_weights:
            logits = np.add(logits, feature_weights, scores)
        logits.clip(*self._limits, scores)
        scores += self._biases.take(decisions, 0, biases, "clip")
        np.exp(scores, scores)
        np.einsum("ij->i", scores, out=totals)
        return weights

    def _tables(self, n_rows: int) -> tuple[np.ndarray, ...]:
        """Return buffer views for all feature weights, each feature's weights, and the biases."""
        buffers = self._memory[: (len(CONTEXTS) + 1) * n_rows].reshape(
            -1, n_rows, BRANCHING_FACTOR
        )
        return buffers[:-1], *buffers


class _Uses(NamedTuple):
    """An index of the weight rows that a batch accesses.

    ``in_order`` lists all accessed rows, sorted and with duplicates. ``shared`` lists the rows
    accessed more than once, by descending ``n_uses``. ``places`` holds the flat positions of their
    accesses, grouped into rounds with the offsets in ``turns``. Each round has one access for every
    row that has any left. ``ranks`` maps each position to its row's index in ``shared``.
    """

    in_order: np.ndarray
    shared: np.ndarray
    n_uses: np.ndarray
    places: np.ndarray
    ranks: np.ndarray
    turns: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, n_rows: int) -> "_Uses":
        """Index the accesses in ``rows`` to a table with ``n_rows`` rows."""
        # Sorting keys with positions in their low bits is much faster than a stable ``argsort``.
        bits = rows.size.bit_length()
        keys = np.left_shift(
            rows.ravel(), bits, dtype="u4" if n_rows << bits <= 1 << 32 else "u8"
        )
        keys |= np.arange(len(keys), dtype=keys.dtype)
        keys.sort()
        sorted_rows = keys >> bits
        is_duplicate = np.zeros(len(keys) + 1, bool)
        np.equal(sorted_rows[1:], sorted_rows[:-1], out=is_duplicate[1:-1])
        run_bounds = (is_duplicate[1:] != is_duplicate[:-1]).nonzero()[0]
        sorted_runs = np.sort(
            run_bounds[::2] - run_bounds[1::2] << bits | run_bounds[::2]
        )
        run_starts = sorted_runs & (1 << bits) - 1
        n_uses = 1 - (sorted_runs >> bits)

        round_sizes = len(n_uses) - np.bincount(n_uses).cumsum()[:-1]
        round_offsets = np.concatenate([[0], round_sizes.cumsum()])
        ranks = np.arange(round_offsets[-1]) - round_offsets[:-1].repeat(round_sizes)
        key_indices = run_starts.take(ranks) + np.arange(
            -1, len(round_sizes) - 1
        ).repeat(round_sizes)
        # The first round takes each row's last access; the remaining accesses follow in order.
        key_indices[: len(n_uses)] += n_uses
        positions = (keys.take(key_indices) & (1 << bits) - 1).astype(np.intp)
        sorted_rows = sorted_rows.astype(np.intp)
        return cls(
            sorted_rows,
            sorted_rows.take(run_starts),
            n_uses,
            positions,
            ranks,
            round_offsets,
        )


class _MiniBatchTrainer:
    """Updates a model in place. All decisions in a batch use the weights from before that batch.

    Fetching a row from memory costs more than the arithmetic on it. Rows used once in a batch are
    therefore updated while still cached, and only shared rows are deferred to the end of the batch.
    """

    def __init__(self, model: Maxent):
        self._model = model
        self._softmax = _Softmax(model, _CACHE_CHUNK_DECISIONS)
        self._rows = model.weights.view((np.void, _ROW_BYTES))
        self._errors = _ScratchBuffer()
        self._amounts = _ScratchBuffer()
        self._sums = _ScratchBuffer()

    def step(
        self, decisions: np.ndarray, rows: np.ndarray, outcomes: np.ndarray
    ) -> None:
        """Apply the gradient update for one batch."""
        uses = _Uses.of(rows, len(self._rows))
        rows = rows.astype(np.intp)
        np.add.at(self._model.updates, uses.in_order, 1.0)
        inverse_lr = self._inertia(rows, 1)
        inverse_lr.ravel()[uses.places] = np.inf

        errors = self._errors.table(len(decisions))
        totals = np.empty(len(decisions), np.float32)
        flat_errors = errors.ravel()
        target_indices = np.arange(0, errors.size, BRANCHING_FACTOR) + outcomes
        for chunk in chunk_slices(len(decisions), self._softmax.size):
            chunk_errors = errors[chunk]
            chunk_totals = totals[chunk]
            chunk_rows = rows[:, chunk].copy()
            weights = self._softmax.fill(
                chunk_errors, chunk_totals, decisions[chunk], chunk_rows
            )
            # Leave the errors unnormalized and divide the step sizes by the totals instead.
            flat_errors[target_indices[chunk]] -= chunk_totals
            deltas = self._amounts.table(chunk_rows.size).reshape(weights.shape)
            deltas[...] = (-1 / (inverse_lr[:, chunk] * chunk_totals))[:, :, None]
            deltas *= chunk_errors
            weights += deltas
            self._rows.put(chunk_rows, weights.view(self._rows.dtype))
        self._change_shared(uses, errors, totals)

    def _change_shared(
        self, uses: _Uses, errors: np.ndarray, totals: np.ndarray
    ) -> None:
        decisions = uses.places - uses.places // len(errors) * len(errors)
        inverse_lr = self._inertia(uses.shared, uses.n_uses).take(uses.ranks)
        deltas = errors.take(decisions, 0, self._amounts.table(len(decisions)), "clip")
        deltas *= (-1 / (inverse_lr * totals.take(decisions)))[:, None]
        weights = self._model.weights.take(
            uses.shared, 0, self._sums.table(len(uses.shared)), "clip"
        )
        for start, end in pairwise(uses.turns.tolist()):
            active_weights = weights[: end - start]
            active_weights += deltas[start:end]
        self._rows.put(uses.shared, weights.view(self._rows.dtype))

    def _inertia(self, rows: np.ndarray, n_uses: np.ndarray | int) -> np.ndarray:
        """Return the inverse learning rate per row. ``updates`` must already include ``n_uses``."""
        previous_updates = (self._model.updates.take(rows) - n_uses).astype(np.float32)
        return (
            np.sqrt(previous_updates + DAMPING) / LEARNING_RATE
            + np.float32(n_uses) / MAX_UPDATE
        )


class _ScratchBuffer:
    """A buffer with ``BRANCHING_FACTOR`` columns, reused across batches so that it stays cached."""

    def __init__(self):
        self._memory = np.empty((0, BRANCHING_FACTOR), np.float32)

    def table(self, n_rows: int) -> np.ndarray:
        """Return an uninitialized view of ``n_rows`` rows, growing the buffer if needed."""
        if len(self._memory) < n_rows:
            self._memory = _aligned_empty(
                (n_rows + n_rows // 8, BRANCHING_FACTOR), np.float32
            )
        return self._memory[:n_rows]
