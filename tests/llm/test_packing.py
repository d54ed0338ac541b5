import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelkin.llm.jobs import packing_report
from reelkin.llm.packing import find_optimal_splits, pack_documents
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def in_order(chunks_df):
    return sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )


def get_sequence_lengths(chunks):
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for chunk in chunks:
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_optimal_splits_match_naive_dynamic_programming(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalty = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        candidate_costs = (
            cost + 10 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 10
        )
        min_cost[end] = min(candidate_costs) + penalty[end]

    splits = find_optimal_splits(positions, list(penalty.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and np.diff(splits).max() <= 10
    assert (
        sum(10 - (b - a) + penalty[b] for a, b in pairwise(splits))
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize(
    "max_length, expected",
    [
        (18, [(1, 0, 13, 0), (2, 0, 13, 0), (3, 0, 18, 0), (3, 18, 13, 0)]),
        (
            20,
            [(1, 0, 13, 0), (2, 0, 6, 13), (2, 6, 7, 0), (3, 0, 12, 7), (3, 12, 19, 0)],
        ),
    ],
)
def test_short_document_is_split_only_to_reduce_sequence_count(
    spark, max_length, expected
):
    sentence = " one two three four five."
    docs = documents(spark, [(1, sentence * 2), (2, sentence * 2), (3, sentence * 5)])
    chunks = in_order(pack_documents(docs, max_length))
    assert [(c.doc_id, c.start, c.length, c.offset) for c in chunks] == expected


@pytest.mark.parametrize("max_length, end_id", [(7, 70_000), (1024, 0)])
def test_edge_case_rows_round_trip_in_order(
    odd_docs, library_tokenizer, max_length, end_id
):
    chunks = in_order(pack_documents(odd_docs, max_length, end_id, shard_bytes=4_000))
    unpacked = []
    for chunk in chunks:
        if chunk.start == 0:
            unpacked.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(unpacked[-1][2])
        unpacked[-1][2].extend(np.frombuffer(chunk.ids, "<u4", chunk.length).tolist())

    encoded = [
        (n, [*library_tokenizer.encode(text or "").ids, end_id])
        for n, text in make_edge_case_rows()
    ]
    assert_same_rows(unpacked, [(n, len(ids), ids) for n, ids in encoded])
    assert [row[0] for row in unpacked] == [
        None,
        None,
        *sorted(n for n, _ in encoded if n),
    ]
    assert max(get_sequence_lengths(chunks)) <= max_length


def test_packing_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(n * 7_919 % 1_000, generate_text(n, n)) for n in range(200)]
    )
    packed_dfs = (
        pack_documents(df, 64, shard_bytes=9_000) for df in (docs, docs.repartition(5))
    )
    assert_same_rows(*packed_dfs)


def test_skewed_doc_id_is_distributed_across_shards(spark, library_tokenizer):
    rows = [(n, generate_text(n, 20)) for n in range(300)]
    rows += [(None, text) for _, text in rows] + [rows[150]] * 300
    chunks = in_order(pack_documents(documents(spark, rows), 64, shard_bytes=4_000))
    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    expected = [(n, len(library_tokenizer.encode(text).ids) + 1) for n, text in rows]
    assert_same_rows(
        [(chunk.doc_id, chunk.doc_tokens) for chunk in first_chunks], expected
    )
    assert sum(get_sequence_lengths(chunks)) == sum(size for _, size in expected)
    assert [chunk.doc_id for chunk in first_chunks] == [None] * 300 + sorted(
        [*range(300), *[150] * 300]
    )
    assert max(Counter(chunk.sequence_id >> 32 for chunk in first_chunks).values()) < 90


def test_empty_input_returns_no_chunks(no_docs):
    assert pack_documents(no_docs).collect() == []


def test_packing_report_has_valid_checksums_and_low_padding(
    spark, medium_dir, medium_texts, library_tokenizer
):
    chunks = in_order(packing_report(spark, medium_dir))
    encoded = zip(
        medium_texts, library_tokenizer.encode_batch(list(medium_texts.values()))
    )
    ids = {n: np.array([*encoding.ids, 0], "<u4") for n, encoding in encoded}
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    lengths = get_sequence_lengths(chunks)
    assert sum(lengths) == sum(map(len, ids.values())) > 0.98 * 1024 * len(lengths)
    assert max(lengths) == 1024
