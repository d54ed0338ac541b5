import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

from reelkin.llm.bpe import DEFAULT_TOKENIZER
from tests.llm import corpora


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def medium_texts(medium_dir):
    """Return ``{doc_id: text}`` for the medium corpus."""
    columns = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture
def odd_docs(spark):
    return corpora.add_conflicting_columns(
        corpora.documents(spark, corpora.make_edge_case_rows())
    )


@pytest.fixture
def no_docs(spark):
    return corpora.documents(spark, [])
