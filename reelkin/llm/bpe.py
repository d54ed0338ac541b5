"""Vectorized byte-level byte pair encoding (BPE).

A batch of texts is split into pre-tokens, which are deduplicated and stored as a ragged array of
symbols. Each iteration merges the lowest-ranked pair of every pre-token in parallel and removes the
pre-tokens that have no merges left from the working set. The final symbols are the tokens, and
they match the output of the ``tokenizers`` library.
"""

import json
import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from reelkin.llm.batches import Ragged, classify_characters, is_utf8_continuation

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)
# Sentinel rank for a symbol that has no right neighbor.
_END_OF_ROW = np.iinfo(np.uint32).max - 1


class EncodedBatch(NamedTuple):
    """Tokenized texts. ``pre_tokens`` maps each text to rows of token ids in ``tokens``."""

    pre_tokens: Ragged
    tokens: Ragged

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self.pre_tokens.holding(
            self.tokens.lengths[self.pre_tokens.values]
        ).sums()

    def ids(self) -> Ragged:
        """Return the token ids of each text."""
        ids = self.tokens.take(self.pre_tokens.values)
        return Ragged(ids.values, ids.offsets[self.pre_tokens.offsets])


class Tokenizer(NamedTuple):
    """An array-backed BPE tokenizer. ``pairs`` and ``merged`` list the merges by rank.

    ``neighbors`` is a boolean matrix of the byte pairs that are adjacent in at least one token.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    neighbors: np.ndarray
    special: Sequence[tuple[str, int]]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        config = json.loads(path.read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_tokens = [
            (token["content"], token["id"]) for token in config["added_tokens"]
        ]
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token)) for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in special_tokens}
        vocab_size = max(id_to_bytes) + 1
        adjacency = np.zeros((256, 256), bool)
        for pair in {
            pair for token in id_to_bytes.values() for pair in pairwise(token)
        }:
            adjacency[pair] = True
        return cls(
            pa.array([id_to_bytes.get(i, b"") for i in range(vocab_size)]),
            np.array([vocab[character] for character in char_to_byte], np.int32),
            pd.Index(
                [vocab[left] * vocab_size + vocab[right] for left, right in merges],
                np.int64,
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            adjacency,
            sorted(special_tokens, key=lambda token: -len(token[0])),
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Tokenize texts. Special tokens in the input map to their ids, but none are added."""
        if not self.special:
            return self._encode_ordinary(Ragged.of_bytes(texts))
        (special_token, token_id), *remaining_special = self.special
        segments = pc.split_pattern(texts.fill_null(""), special_token)
        encoded = self._replace(special=remaining_special).encode(segments.flatten())
        text_offsets = segments.offsets.to_numpy()
        insert_positions = np.delete(encoded.pre_tokens.offsets, text_offsets)
        pre_tokens = Ragged(
            np.insert(
                encoded.pre_tokens.values, insert_positions, len(encoded.tokens.lengths)
            ),
            encoded.pre_tokens.offsets[text_offsets]
            + text_offsets
            - np.arange(len(text_offsets)),
        )
        ids = np.append(encoded.tokens.values, token_id)
        lengths = np.append(encoded.tokens.lengths, 1)
        return EncodedBatch(
            pre_tokens, Ragged.of_lengths(ids.astype(np.int32), lengths)
        )

    def _encode_ordinary(self, texts: Ragged) -> EncodedBatch:
        bounds = find_pre_token_bounds(texts)
        encoded = Ragged(texts.values, bounds).as_binary().dictionary_encode()
        pre_tokens = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(bounds, texts.offsets)
        )
        return EncodedBatch(
            pre_tokens, self._merge(Ragged.of_bytes(encoded.dictionary))
        )

    def _merge(self, pre_tokens: Ragged) -> Ragged:
        """Apply BPE merges to each row of bytes until none remain, and return the token ids."""
        symbols = self.byte_ids[pre_tokens.values]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[pre_tokens.offsets[1:] - 1] = _END_OF_ROW
        # No merge can span bytes that are never adjacent in a token, so split long rows there.
        ranks[~self.neighbors[pre_tokens.values, np.roll(pre_tokens.values, -1)]] = (
            _END_OF_ROW
        )
        positions = np.arange(len(symbols), dtype=np.int32)
        token_ids = np.full(len(symbols), -1, np.int32)
        while len(symbols):
            ends = np.flatnonzero(ranks == _END_OF_ROW) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks < _END_OF_ROW
            finished_idx = np.flatnonzero(~is_active)
            token_ids[positions[finished_idx]] = symbols[finished_idx]

            left_idx = _drop_overlapping_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left_idx], ranks[left_idx] = (
                self.merged[ranks[left_idx]],
                ranks[left_idx + 1],
            )
            is_active[left_idx + 1] = False
            is_changed = np.zeros(len(symbols), bool)
            is_changed[left_idx] = is_changed[left_idx - 1] = True

            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
            stale_idx = np.flatnonzero(is_changed[active_idx] & (ranks != _END_OF_ROW))
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
        return pre_tokens.holding(token_ids).where(token_ids >= 0)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 if it has no merge rule."""
        pair_keys = left_ids * np.int64(len(self.spellings)) + right_ids
        return self.pairs.get_indexer(pair_keys).astype(np.uint32)


def find_pre_token_bounds(texts: Ragged) -> np.ndarray:
    """Return the start byte offset of each pre-token, followed by the end offset of the last.

    A pre-token is a contraction; a run of letters, numbers or symbols with an optional leading
    space; or a run of whitespace, whose last character is split off if more text follows.
    """
    data = texts.values
    classes = classify_characters(data, _classify_character)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    last_spaces = np.flatnonzero(
        (classes == _SPACE) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := is_utf8_continuation(data[last_spaces])).any():
        last_spaces -= is_continuation
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, e.g. for the pair ``aa`` in ``aaaa``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes other than space represent themselves."""
    placeholders = map(chr, range(256, 512))
    printable = {byte for byte in range(256) if chr(byte).isprintable()} - {ord(" ")}
    return {
        chr(byte) if byte in printable else next(placeholders): byte
        for byte in range(256)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
