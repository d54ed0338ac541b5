"""Naive reference implementations of the operators, working on lists of ids and texts."""

import hashlib
import math
import re
from collections import Counter

import xxhash


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def simhash(text):
    tokens = tokenize(text)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_reachable_nodes(start, nodes, has_edge):
    visited, frontier = {start}, [start]
    while frontier:
        node = frontier.pop()
        new_nodes = {other for other in nodes if has_edge(node, other)} - visited
        visited |= new_nodes
        frontier += new_nodes
    return visited


def _find_spans(text, detectors):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def secrets(text):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    detectors = [
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 12),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 16),
    ]
    return _find_spans(text, detectors)


def identifiers(text):
    def extract_digits(match):
        return [int(character) for character in match[0] if character.isdigit()]

    def is_valid_card_number(match):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            12 <= len(weighted) <= 19
            and sum(w - 9 * (w > 9) for w in weighted) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return _find_spans(text, detectors)


def summarize_spans(spans, kinds):
    counts = Counter(kind for kind, _, _ in spans)
    return (
        *(counts[kind] for kind in kinds),
        sha256(":".join(map(str, span)) for span in spans),
    )


def compute_unigram_scores(texts, training_texts):
    """Yield each text's token count, in-vocabulary token count and log10 unigram probability."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*tokenize(text), None]]
        yield len(freqs), sum(map(bool, freqs)), sum(
            math.log10((c + 0.5) / total) for c in freqs
        )


def find_ngram_overlaps(texts, items, ngram_size=10):
    """Yield each text's word count, matched word positions and matching item ids."""

    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        for i in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index.setdefault(item_words[i : i + ngram_size], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(split_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[i : i + length]):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        yield len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )
