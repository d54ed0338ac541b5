"""Text batches stored as flat NumPy arrays for vectorized processing of many documents."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text processed at a time. Intermediate arrays use about 30 times as much memory.
SLICE_BYTES = 4 << 20

# Number of words hashed per chunk, sized to fit in the CPU cache.
_CACHE_CHUNK_WORDS = 2_048


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build one row of bytes per string or binary value. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build one row per Arrow list. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return self._replace(values=values)

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        nonempty = self.lengths > 0
        sums = np.zeros(
            len(nonempty), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        sums[nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][nonempty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        result = Ragged.of_lengths(self.values, lengths)
        indices = np.repeat(self.offsets[row_indices] - result.offsets[:-1], lengths)
        indices += np.arange(len(indices))
        return result.holding(self.values[indices])

    def distinct(self) -> "Ragged":
        """Sort and deduplicate each row. Values must be non-negative and fit in 32 bits."""
        keys = np.sort(self.owners() << 32 | self.values)
        return self.holding(keys & 0xFFFFFFFF).where(np.diff(keys, prepend=-1) != 0)

    def as_lists(self, values: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, optionally substituting ``values``."""
        offsets = pa.array(self.offsets, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.values if values is None else values
        )

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words: per-text indices into ``distinct``, with optional byte spans."""

    codes: Ragged
    distinct: pa.Array
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray) -> "Words":
        """Extract words as the runs of bytes for which ``word_mask`` is true."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        words = Ragged.of_lengths(texts.values[word_mask], ends - starts)
        encoded = words.as_binary().view(pa.string()).dictionary_encode()
        codes = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
        )
        return cls(codes, encoded.dictionary, starts, ends)

    @classmethod
    def alphanumeric(cls, texts: Ragged) -> "Words":
        """Extract lowercased runs of Unicode letters and digits."""
        words = cls.of(texts, classify_characters(texts.values, str.isalnum).view(bool))
        return words.respelled(pc.utf8_lower(words.distinct))

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each entry of ``distinct``, merging entries that become identical."""
        encoded = replacements.dictionary_encode()
        codes = self.each(encoded.indices.to_numpy())
        return self._replace(codes=codes, distinct=encoded.dictionary)

    def each(self, lookup: np.ndarray) -> Ragged:
        """Map every word of every text to its value in ``lookup``, aligned with ``distinct``."""
        return self.codes.holding(lookup[self.codes.values])

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash for each entry of ``distinct``, stable across batches."""
        hashes = np.empty(len(self.distinct), np.uint64)
        data, offsets = Ragged.of_bytes(self.distinct)
        for chunk in chunk_slices(len(hashes), _CACHE_CHUNK_WORDS):
            bounds = offsets[chunk.start : chunk.stop + 1]
            word_bytes = data[bounds[0] : bounds[-1]]
            starts = bounds[:-1] - bounds[0]
            positions = np.arange(len(word_bytes)) - np.repeat(starts, np.diff(bounds))
            hashes[chunk] = np.add.reduceat(
                splitmix64(positions << 8 | word_bytes), starts
            )
        return hashes


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``chunk_size`` elements."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 function."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ mixed >> 31


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Map each UTF-8 byte to its character's class, classifying each distinct character once."""
    ascii_classes = bytes(classify(chr(code_point)) for code_point in range(128))
    classes = np.frombuffer(bytearray(data).translate(ascii_classes * 2), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[unique_code_points] = [
        classify(chr(code_point)) for code_point in unique_code_points
    ]
    classes[non_ascii] = lookup[code_points][
        np.cumsum(~is_utf8_continuation(data[non_ascii])) - 1
    ]
    return classes


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of at most ``max_bytes``, not counting each slice's last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn``, which returns output columns, to batches of bounded ``text`` size."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], max_bytes):
                yield pa.record_batch(batch_fn(batch[row_slice]))

    return df.mapInArrow(map_partition, schema)
