import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.batches import slice_by_bytes
from reelkin.llm.bpe import Tokenizer
from reelkin.llm.jobs import token_report
from reelkin.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows

FRAGMENTS = "' s t re ve m ll d S a aa 1 ! é 日 😀 <|endoftext|> <|".split()
FRAGMENTS += " \n\t\u3000\x1c\x85"
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_token_ids_match_library_tokenizer(tokenizer, library_tokenizer, texts):
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.ids().as_lists().to_pylist() == expected
    assert encoded.counts().tolist() == [len(ids) for ids in expected]


def test_very_long_word_matches_library_tokenizer(tokenizer, library_tokenizer):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=300_000))
    ids = tokenizer.encode(pa.array([word])).ids()
    assert ids.values.tolist() == library_tokenizer.encode(word).ids


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Tokenizer.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_slices_cover_each_text_once_regardless_of_length():
    texts = pa.array(["a" * 25, None, "bb", "", "c" * 9, "d"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 1), slice(1, 5), slice(5, 6)]
    assert not list(slice_by_bytes(texts[:0]))


def test_counts_tokens_for_each_edge_case_row(odd_docs, library_tokenizer):
    texts = [(n, text or "") for n, text in make_edge_case_rows()]
    expected = [
        (n, len(text.encode()), len(library_tokenizer.encode(text)))
        for n, text in texts
    ]
    assert_same_rows(count_tokens(odd_docs), expected)


def test_empty_input_returns_no_counts(no_docs):
    assert count_tokens(no_docs).collect() == []


def test_token_report_flags_long_documents(
    spark, medium_dir, medium_texts, library_tokenizer
):
    counts = map(len, library_tokenizer.encode_batch(list(medium_texts.values())))
    expected = [(n, count, count > 512) for n, count in zip(medium_texts, counts)]
    assert_same_rows(token_report(spark, medium_dir).drop("n_bytes"), expected)
