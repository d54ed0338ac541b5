"""Pack documents, in order, into fixed-length training sequences.

The documents' tokens are concatenated into one stream, and dynamic programming selects the split
points. The cost is the total padding plus a penalty per split: zero between documents, small
between sentences, and larger within a sentence. The optimal path to a split extends the lowest-cost
split at most one sequence length earlier, which a monotonic queue finds in amortized constant time.

The stream is partitioned into shards of consecutive documents that are packed independently. Each
shard ends its last sequence, adding less than one sequence of padding to the thousand or more
sequences it fills.
"""

from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelkin.llm.batches import Ragged, map_text_batches
from reelkin.llm.bpe import Tokenizer
from reelkin.llm.documents import select_id_and_text, row_salt
from reelkin.llm.shards import (
    SHARD_BYTES,
    assign_shards,
    compute_shard_bounds,
    has_split_ids,
)
from reelkin.workspace import materialize

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

# Matches a token that contains a newline or ends with a period, question mark or exclamation mark.
SENTENCE_END_PATTERN = r"""\n|[.!?]["')\]]*$"""


class SplitPenalties(NamedTuple):
    """Split penalties, in padding tokens, and the stride between candidate splits in a sentence."""

    between_sentences: int = 8
    within_sentence: int = 32
    stride: int = 32


def pack_documents(
    docs: DataFrame,
    max_length: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    costs: SplitPenalties = SplitPenalties(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Split documents into pieces and assign them to sequences of at most ``max_length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    piece holds ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian 32-bit
    integers, and is placed at ``offset`` in its sequence. ``sequence_id`` increases with ``doc_id``
    and has gaps between shards.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, and duplicate rows are
    preserved. Rows with the same id are ordered by their encoded tokens, per shard if they span
    several. Ties between packings of equal cost are broken in favor of later splits. The tokens are
    shuffled once, and the texts are never shuffled.
    """
    if max_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer = Tokenizer.load(tokenizer_path)
    shard_bounds = docs.sparkSession.sparkContext.broadcast(
        compute_shard_bounds(docs, shard_bytes)
    )
    is_sentence_end = np.zeros(max(len(tokenizer.spellings), end_id + 1), bool)
    is_sentence_end[
        np.flatnonzero(
            pc.match_substring_regex(tokenizer.spellings, SENTENCE_END_PATTERN)
        )
    ] = 1
    id_dtype = np.min_scalar_type(len(is_sentence_end) - 1)

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encode(batch["text"]).ids()
        terminated_ids = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], end_id)
        return {
            "shard": assign_shards(
                shard_bounds.value, batch["doc_id"], batch["lot"].to_numpy()
            ),
            "doc_id": batch["doc_id"],
            "ids": Ragged.of_lengths(terminated_ids, ids.lengths + 1).as_binary(),
        }

    def pack_shard(shard: pa.Table) -> pa.Table:
        order = [("doc_id", "ascending"), ("ids", "ascending")]
        shard = shard.sort_by(order, null_placement="at_start")
        encoded = Ragged.of_bytes(shard["ids"].combine_chunks())
        ids = Ragged(
            encoded.values.view(id_dtype), encoded.offsets // id_dtype.itemsize
        )
        positions, penalties = find_candidate_splits(
            ids.holding(is_sentence_end[ids.values]), max_length, costs
        )
        return _build_pieces(
            shard, ids, find_optimal_splits(positions, penalties, max_length)
        )

    texts = select_id_and_text(docs, row_salt().alias("lot"))
    tokenized = map_text_batches(
        texts, tokenize_batch, "shard long, doc_id long, ids binary"
    )
    if has_split_ids(shard_bounds.value):
        tokenized = materialize(tokenized)
    return tokenized.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def find_candidate_splits(
    is_sentence_end: Ragged, max_length: int, costs: SplitPenalties
) -> tuple[list[int], list[int]]:
    """Return the candidate split positions, from 0 to the stream's end, and their penalties."""
    is_boundary = np.concatenate([[True], is_sentence_end.values])
    is_boundary[is_sentence_end.offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    stride = min(costs.stride, max_length)
    n_splits = np.append(-(-np.diff(boundaries) // stride), 1)
    steps = np.arange(n_splits.sum()) - np.repeat(
        np.cumsum(n_splits) - n_splits, n_splits
    )
    positions = np.repeat(boundaries, n_splits) + steps * stride
    penalties = np.where(steps > 0, costs.within_sentence, costs.between_sentences)
    penalties[np.searchsorted(positions, is_sentence_end.offsets)] = 0
    return positions.tolist(), penalties.tolist()


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_length: int
) -> np.ndarray:
    """Return the ``positions`` that minimize padding plus penalties, including both endpoints."""
    # Total padding is total sequence capacity minus a constant, so each sequence costs max_length.
    backpointers = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while queue[0][1] < position - max_length:
            queue.popleft()
        cost, _, backpointers[i] = queue[0]
        cost += max_length + penalties[i]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, i))

    best_path = [len(positions) - 1]
    while best_path[-1]:
        best_path.append(backpointers[best_path[-1]])
    return np.array([positions[i] for i in reversed(best_path)])


def _build_pieces(shard: pa.Table, ids: Ragged, splits: np.ndarray) -> pa.Table:
    """Slice the token stream at every split and document boundary, returning one row per piece."""
    pieces = Ragged(ids.values.astype("<u4"), np.union1d(splits, ids.offsets))
    starts = pieces.offsets[:-1]
    doc_indices = np.searchsorted(ids.offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts - ids.offsets[doc_indices],
            "length": pieces.lengths,
            "doc_tokens": ids.lengths[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "ids": pieces.as_binary(),
        }
    )
