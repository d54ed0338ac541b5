"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame

from reelkin.llm.batches import Ragged, map_text_batches
from reelkin.llm.bpe import Tokenizer
from reelkin.llm.documents import select_id_and_text


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` in one scan with no shuffle.

    A special token in the text counts as one token, and no special tokens are added. Null or empty
    text has zero tokens. Duplicate rows are counted individually.
    """
    tokenizer = Tokenizer.load(tokenizer_path)

    def count_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": Ragged.of_bytes(batch["text"]).lengths,
            "n_tokens": tokenizer.encode(batch["text"]).counts(),
        }

    return map_text_batches(
        select_id_and_text(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
    )
