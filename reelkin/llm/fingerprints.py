"""Fuzzy text fingerprints using context-triggered piecewise hashing (CTPH).

A chunk ends wherever a rolling hash of the last few bytes falls in the lowest ``1 / block size`` of
its range. Chunk boundaries are therefore content-defined, and an edit leaves the surrounding chunks
unchanged. Each chunk contributes one character to a signature (Kornblum, "Identifying almost
identical files using context triggered piecewise hashing", 2006).

The fingerprint format is ``block size:signature:signature at twice the block size``. The block size
is the smallest that splits the whole text into at most 64 chunks, so the text is never truncated.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from reelkin.llm.batches import Ragged, splitmix64
from reelkin.llm.documents import clean_text

MIN_BLOCK_SIZE = 3
MAX_CHUNKS = 64

# The Base64 alphabet.
_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
).encode()
_HASH_RANGE = 1 << 32


def fuzzy_hash(text: Column | str) -> Column:
    """Compute the fingerprint of a text of any length. Null or empty text yields ``3::``.

    The result depends only on the text, so identical texts and duplicate rows share a fingerprint.
    """
    return arrow_udf(_hash_batch, StringType())(clean_text(text))


def fuzzy_hash_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is one minus the normalized edit distance between their signatures at the smallest
    common block size, or 0 if they have no block size in common. Unrelated texts score about 0.03.
    """
    return arrow_udf(_compute_similarities, DoubleType())(left, right)


def _hash_batch(texts: pa.Array) -> pa.Array:
    return pa.array([_hash_text(text.as_buffer()) for text in texts], pa.string())


def _hash_text(text: pa.Buffer) -> str:
    # Use a strided view to read the 7-byte sliding window at every position at once.
    windows = np.ndarray(len(text), "<u8", bytes(7) + text, strides=(1,)) >> 8
    hashes = (splitmix64(windows) >> 32).astype(np.uint32)
    block_size = MIN_BLOCK_SIZE
    if len(hashes) > MAX_CHUNKS:
        cutoff_hash = int(np.partition(hashes[:-1], MAX_CHUNKS - 1)[MAX_CHUNKS - 1])
        while cutoff_hash < _HASH_RANGE // block_size:
            block_size *= 2
    return f"{block_size}:{_compute_signature(hashes, block_size)}:{_compute_signature(hashes, 2 * block_size)}"


def _compute_signature(hashes: np.ndarray, block_size: int) -> str:
    if not len(hashes):
        return ""
    chunk_starts = np.flatnonzero(hashes[:-1] < _HASH_RANGE // block_size) + 1
    chunk_hashes = np.add.reduceat(
        hashes, np.concatenate([[0], chunk_starts]), dtype=np.uint32
    )
    return chunk_hashes.astype(np.uint8).tobytes().translate(_ALPHABET * 4).decode()


def _compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    (left_size, *left_signatures), (right_size, *right_signatures) = (
        _parse_fingerprints(left),
        _parse_fingerprints(right),
    )
    left_signature = pc.if_else(left_size >= right_size, *left_signatures)
    right_signature = pc.if_else(right_size >= left_size, *right_signatures)
    max_length = np.maximum(
        pc.binary_length(left_signature), pc.binary_length(right_signature)
    )
    scores = 1 - edit_distances(left_signature, right_signature) / np.maximum(
        max_length, 1
    )
    is_comparable = np.maximum(left_size, right_size) <= 2 * np.minimum(
        left_size, right_size
    )
    null_mask = np.asarray(pc.or_(left.is_null(), right.is_null()))
    return pa.array(scores * is_comparable, mask=null_mask)


def _parse_fingerprints(
    fingerprints: pa.Array,
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    parts = pc.split_pattern(fingerprints.fill_null("0::"), ":")
    block_size, fine_signature, coarse_signature = (
        pc.list_element(parts, i) for i in range(3)
    )
    return block_size.cast(pa.int64()).to_numpy(), fine_signature, coarse_signature


def edit_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the Levenshtein distance for each pair of signatures.

    Each column of the dynamic programming matrix is encoded as 64-bit vectors of its positive and
    negative vertical deltas, ``vp`` and ``vn``; ``hp`` and ``hn`` are the horizontal deltas
    (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    (pattern, pattern_len), (text, text_len) = _pad_signatures(left), _pad_signatures(
        right
    )
    vp = ~np.zeros(len(left), np.uint64)
    vn = np.zeros(len(left), np.uint64)
    for column in range(text_len.max(initial=0)):
        match_mask = np.packbits(
            pattern == text[:, column, None], bitorder="little"
        ).view("<u8")
        diagonal_zero = ((match_mask & vp) + vp) ^ vp | match_mask | vn
        hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
        hn = (vp & diagonal_zero) << 1
        vp = np.where(column < text_len, hn | ~(diagonal_zero | hp), vp)
        vn = np.where(column < text_len, hp & diagonal_zero, vn)
    row_mask = np.packbits(
        np.arange(MAX_CHUNKS) < pattern_len[:, None], bitorder="little"
    ).view("<u8")
    return text_len + np.bitwise_count(vp & row_mask) - np.bitwise_count(vn & row_mask)


def _pad_signatures(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    characters = Ragged.of_bytes(pc.ascii_rpad(signatures, MAX_CHUNKS)).values
    return (
        characters.reshape(len(signatures), MAX_CHUNKS),
        pc.binary_length(signatures).to_numpy(),
    )
