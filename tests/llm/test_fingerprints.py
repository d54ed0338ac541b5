import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelkin.llm.fingerprints import (
    MAX_CHUNKS,
    edit_distances,
    fuzzy_hash,
    fuzzy_hash_similarity,
)
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, generate_text, table

SIGNATURES = st.text("abc", max_size=9) | st.text(
    "abc", min_size=60, max_size=MAX_CHUNKS
)


@given(st.lists(st.tuples(SIGNATURES, SIGNATURES), min_size=1, max_size=5))
def test_edit_distances_match_reference_levenshtein(pairs):
    actual = edit_distances(*map(pa.array, zip(*pairs)))
    assert actual.tolist() == [brute_force.levenshtein(*pair) for pair in pairs]


def test_signatures_are_compared_at_a_common_block_size(spark):
    cases = [
        ("6:abcd:xy", "6:abed:zz", 0.75),
        ("6:abcd:xy", "12:xz:q", 0.5),
        ("12:xz:q", "6:abcd:xy", 0.5),
        ("6:abcd:abcd", "24:abcd:abcd", 0.0),
        ("3::", "3::", 1.0),
        ("3::", "3:a:a", 0.0),
        (None, "3:a:a", None),
    ]
    pairs = table(spark, cases, "a string, b string, expected double")
    scored = pairs.select("expected", fuzzy_hash_similarity("a", "b")).collect()
    assert all(expected == actual for expected, actual in scored)


def test_similarity_decreases_with_edit_size_regardless_of_position(spark):
    text = generate_text(1, 5_000)
    other = generate_text(2, 5_000)
    variants = [
        text,
        "New start " + text,
        text + " new end",
        text[:15_000] + other[15_000:],
        other,
    ]
    rows = [(i, text, variant) for i, variant in enumerate(variants)]
    pairs = table(spark, rows, "n int, a string, b string")
    scores = pairs.select(
        "n", fuzzy_hash_similarity(fuzzy_hash("a"), fuzzy_hash("b"))
    ).collect()
    identical, prefixed, suffixed, half_replaced, unrelated = (
        score for _, score in sorted(scores)
    )
    assert identical == 1 and 0.9 < prefixed < 1 and 0.9 < suffixed < 1
    assert 0.3 < half_replaced < 0.7 and unrelated < 0.15


def test_edge_case_fingerprints_are_bounded_and_unique_per_text(odd_docs):
    rows = odd_docs.select("text", fuzzy_hash("text")).collect()
    pairs = {(text or "", fingerprint) for text, fingerprint in rows}
    assert len(rows) == len(make_edge_case_rows()) and ("", "3::") in pairs
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert (
        max(len(part) for _, fingerprint in pairs for part in fingerprint.split(":"))
        <= MAX_CHUNKS
    )


def test_empty_input_returns_no_fingerprints(no_docs):
    assert no_docs.select(fuzzy_hash("text")).collect() == []
