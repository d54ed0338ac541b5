"""Redact personal data, along with words in the same document that could re-identify it.

The protected entities are the addresses and numbers detected by ``identifiers``. Masking an entity
is not enough if a co-occurring word, such as a rare name, appears nowhere else. An entity in ``n``
of ``N`` documents has information content ``log(N / n)``. A word's disclosure is its document-level
pointwise mutual information (PMI) with the entity, as a fraction of that content. A word above the
disclosure threshold is generalized to its stem (a fixed-length prefix), or removed if the stem also
exceeds the threshold (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    length,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelkin.llm.batches import (
    Ragged,
    Words,
    slice_by_bytes,
    is_utf8_continuation,
    map_text_batches,
)
from reelkin.llm.documents import document_key, unique_column_name, clean_text
from reelkin.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    build_span_mask,
    normalize_entity,
    find_identifiers,
    may_contain_identifiers,
)
from reelkin.operators.joins import (
    broadcast_or_skew_join,
    broadcast_if_small,
    many_to_many_join,
    can_broadcast,
)
from reelkin.workspace import materialize

GENERALIZED, REMOVED = "generalized", "removed"

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SANITIZED_SCHEMA = (
    "changed_text string, spans array<struct<kind string, start long, end long>>"
)


class SanitizationPolicy(NamedTuple):
    """The disclosure threshold and the prefix length kept when a word is generalized."""

    max_disclosure: float = 0.9
    stem_letters: int = 3


class _AnnotatedText(NamedTuple):
    """A text with its identifier spans and per-word offsets, term hashes and stem hashes.

    ``outside`` flags the words that do not overlap any identifier.
    """

    row: int
    text: str
    identifiers: list[Span]
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    stems: np.ndarray
    outside: np.ndarray


def find_personal_data(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, personal data ``spans`` and sanitized ``text``.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points; spans are sorted by
    start. In addition to the identifier kinds, ``generalized`` and ``removed`` mark every occurrence
    of a word that discloses an identifier in the same document. Documents without identifiers are
    unchanged, and null text stays null. Duplicate rows are counted and returned individually.
    """
    joined, sanitized = _prepare_sanitization(docs.select("doc_id", "text"), policy)
    text = coalesce(sanitized["changed_text"], "text").alias("text")
    return joined.select(
        col("doc_id").cast("long"), sanitized["spans"].alias("spans"), text
    )


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Sanitize ``text`` as in ``find_personal_data``, preserving all rows and columns.

    An identifier is replaced by its kind (e.g. ``<EMAIL>``), a removed word by ``<REMOVED>``, and a
    generalized word by its prefix and ``*``. If present, ``n_chars`` is updated for modified rows.
    """
    joined, sanitized = _prepare_sanitization(docs, policy)
    changed_text = sanitized["changed_text"]
    updates = {"text": coalesce(changed_text, "text")}
    if length_type := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = coalesce(length(changed_text).cast(length_type), "n_chars")
    return joined.withColumns(updates).drop(joined.columns[-1])


def find_disclosures(docs: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Find, per document ``key``, each ``term`` whose ``disclosure`` of an ``entity`` is too high.

    ``stem`` is set for words, except those that occur only inside identifiers. An entity present in
    every document has no information content, so no term discloses it.
    """
    n_docs = docs.count()
    doc_contents = materialize(_extract_entities_and_terms(docs, policy))
    terms = doc_contents.select("key", "copies", inline(arrays_zip("term", "stem")))
    frequencies = _document_frequencies(docs, terms.select("term").distinct(), policy)

    # A term with a document frequency above this bound is safe, even if it occurs in every document
    # that contains the entity.
    inverse_doc_freq = n_docs / col("n_entity")
    max_doc_freq = ceil(
        col("n_entity") * inverse_doc_freq ** (1 - policy.max_disclosure)
    )
    entities = _count_entities(doc_contents).where(col("n_entity") < n_docs)
    entities = materialize(entities.withColumn("ceiling", max_doc_freq))
    freq_limits = entities.groupBy("key").agg(F.max("ceiling").alias("ceiling"))
    terms = broadcast_or_skew_join(
        broadcast_or_skew_join(terms, frequencies, ["term"]), freq_limits, ["key"]
    )
    terms = materialize(terms.where("n_term <= ceiling").drop("ceiling"))
    pairs = many_to_many_join(terms, entities, ["key"], "term", "entity").where(
        "n_term <= ceiling"
    )

    cooccurrences = pairs.groupBy("entity", "term", "n_entity", "n_term")
    cooccurrences = cooccurrences.agg(F.sum("copies").alias("n_both"))
    mutual_information = log(inverse_doc_freq) + log(col("n_both") / col("n_term"))
    disclosure = try_divide(mutual_information, log(inverse_doc_freq)).alias(
        "disclosure"
    )
    unsafe_pairs = cooccurrences.select("entity", "term", disclosure)
    unsafe_pairs = unsafe_pairs.where(col("disclosure") > policy.max_disclosure)
    joined = broadcast_or_skew_join(
        pairs.select("key", "entity", "term", "stem"), unsafe_pairs, ["entity", "term"]
    )
    return joined.where(col("disclosure").isNotNull())


def _prepare_sanitization(
    docs: DataFrame, policy: SanitizationPolicy
) -> tuple[DataFrame, Column]:
    """Return ``docs`` with unsafe terms as the last column, and the sanitized result expression."""

    @arrow_udf(_SANITIZED_SCHEMA)
    def sanitize_batch(
        texts: pa.Array, terms: pa.Array, to_remove: pa.Array
    ) -> pa.Array:
        changed_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for annotated in _annotate_texts(texts, policy):
            row = annotated.row
            term_lists = (column[row].as_py() or [] for column in (terms, to_remove))
            spans[row] = _find_unsafe_spans(annotated, *term_lists, policy)
            changed_texts[row] = _mask_spans(annotated.text, spans[row], policy)
        columns = [
            pa.array(changed_texts, pa.string()),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["changed_text", "spans"])

    unsafe_col = unique_column_name(docs, "unsafe")
    joined = _attach_unsafe_terms(docs, _find_unsafe_terms(docs, policy), unsafe_col)
    return joined, sanitize_batch(
        clean_text(), f"{unsafe_col}.terms", f"{unsafe_col}.to_remove"
    )


def _attach_unsafe_terms(
    docs: DataFrame, unsafe_terms: DataFrame, output_col: str
) -> DataFrame:
    """Join each document to its unsafe terms, shuffling at most the texts that pass the prefilter."""
    term_lists = unsafe_terms.groupBy("key").agg(
        collect_list("term").alias("terms"),
        collect_list(when(col("remove"), col("term"))).alias("to_remove"),
    )
    term_lists = term_lists.select(struct("*").alias(output_col))
    join_condition = document_key() == col(f"{output_col}.key")
    if can_broadcast(unsafe_terms, unsafe_terms.count()):
        return docs.join(broadcast(term_lists), join_condition, "left")
    is_candidate = clean_text().rlike(PREFILTER_PATTERN)
    joined = docs.where(is_candidate).join(term_lists, join_condition, "left")
    return joined.union(docs.where(~is_candidate).withColumn(output_col, lit(None)))


def _find_unsafe_terms(docs: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return each unsafe ``term`` per document ``key``, with ``remove`` set if its stem is unsafe."""
    disclosures = materialize(find_disclosures(docs, policy))
    stems = disclosures.where(col("stem").isNull()).select(
        "entity", col("term").alias("stem")
    )
    stems = stems.distinct().withColumn("tells", lit(True))
    words = broadcast_or_skew_join(
        disclosures.where(col("stem").isNotNull()), stems, ["entity", "stem"]
    )
    return materialize(
        words.groupBy("key", "term").agg((count("tells") > 0).alias("remove"))
    )


def _extract_entities_and_terms(
    docs: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Return ``copies``, ``entities``, and ``term`` and ``stem`` arrays per ``key`` with identifiers.

    The terms include all of the document's words and stems, consistent with ``_document_frequencies``.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        rows, entities, terms, stems = [], [], [], []
        for annotated in _annotate_texts(batch["text"], policy):
            stem_by_term = dict.fromkeys(annotated.terms.tolist())
            outside = annotated.outside
            stem_by_term.update(dict.fromkeys(annotated.stems.tolist()))
            stem_by_term.update(
                zip(
                    annotated.terms[outside].tolist(), annotated.stems[outside].tolist()
                )
            )
            rows.append(annotated.row)
            entities.append(
                sorted(
                    {
                        normalize_entity(annotated.text, span)
                        for span in annotated.identifiers
                    }
                )
            )
            terms.append(list(stem_by_term))
            stems.append(list(stem_by_term.values()))
        return {
            "key": batch["key"].take(pa.array(rows, pa.int64())),
            "entities": pa.array(entities, pa.list_(pa.string())),
            "term": pa.array(terms, pa.list_(pa.int64())),
            "stem": pa.array(stems, pa.list_(pa.int64())),
        }

    texts = docs.select(document_key().alias("key"), clean_text().alias("text"))
    array_fields = "entities array<string>, term array<long>, stem array<long>"
    extracted = map_text_batches(
        texts, extract_batch, f"key struct<doc_id long, digest long>, {array_fields}"
    )
    first_values = (first(name).alias(name) for name in extracted.columns[1:])
    return extracted.groupBy("key").agg(count("*").alias("copies"), *first_values)


def _count_entities(doc_contents: DataFrame) -> DataFrame:
    """Return each ``entity`` per ``key``, with the number of rows containing it as ``n_entity``.

    Entities that occur in exactly the same documents have identical disclosure scores and are merged.
    This avoids pairing every address in a long address list with every word in the document.
    """
    mentions = doc_contents.select(
        "key", "copies", explode("entities").alias("spelling")
    )
    entities = mentions.groupBy("spelling").agg(
        bit_xor(xxhash64("key")).alias("entity"), F.sum("copies").alias("n_entity")
    )
    return (
        broadcast_or_skew_join(mentions, entities, ["spelling"])
        .select("key", "entity", "n_entity")
        .distinct()
    )


def _document_frequencies(
    docs: DataFrame, terms: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Compute the corpus-wide document frequency ``n_term`` of each word or stem in ``terms``."""

    def count_terms(batch: pa.RecordBatch) -> dict:
        forms = _extract_words_and_stems(Ragged.of_bytes(batch["text"]), policy)
        return {
            "term": np.concatenate([form.hashes().view(np.int64) for form in forms]),
            "n": np.concatenate(
                [np.bincount(form.codes.distinct().values) for form in forms]
            ),
        }

    batch_counts = map_text_batches(
        docs.select(clean_text().alias("text")), count_terms, "term long, n long"
    )
    # Aggregate before the join so that each requested term is joined once, not once per batch.
    totals = batch_counts.groupBy("term").agg(F.sum("n").alias("n_term"))
    return totals.join(broadcast_if_small(terms), "term")


def _extract_words_and_stems(
    texts: Ragged, policy: SanitizationPolicy
) -> tuple[Words, Words]:
    words = Words.alphanumeric(texts)
    stems = pc.utf8_slice_codeunits(words.distinct, 0, policy.stem_letters)
    return words, words.respelled(pc.binary_join_element_wise(stems, "*", ""))


def _annotate_texts(
    texts: pa.Array, policy: SanitizationPolicy
) -> Iterator[_AnnotatedText]:
    """Yield an ``_AnnotatedText`` for each text that contains identifiers."""
    for chunk in slice_by_bytes(texts):
        rows = chunk.start + may_contain_identifiers(texts[chunk])
        text_bytes = Ragged.of_bytes(texts.take(rows))
        words, stems = _extract_words_and_stems(text_bytes, policy)
        terms = [
            form.each(form.hashes().view(np.int64)).values for form in (words, stems)
        ]
        char_offsets = np.concatenate(
            [[0], np.cumsum(~is_utf8_continuation(text_bytes.values))]
        )
        for i, row in enumerate(rows.tolist()):
            text = texts[row].as_py()
            if identifiers := find_identifiers(text):
                word_slice, text_start = (
                    slice(*words.codes.offsets[i : i + 2]),
                    char_offsets[text_bytes.offsets[i]],
                )
                starts, ends = (
                    char_offsets[offsets[word_slice]] - text_start
                    for offsets in (words.starts, words.ends)
                )
                mask_cumsum = np.concatenate(
                    [[0], np.cumsum(build_span_mask(identifiers, len(text)))]
                )
                outside = mask_cumsum[starts] == mask_cumsum[ends]
                columns = (starts, ends, *(hashes[word_slice] for hashes in terms))
                yield _AnnotatedText(row, text, identifiers, *columns, outside)


def _find_unsafe_spans(
    annotated: _AnnotatedText, terms: list, to_remove: list, policy: SanitizationPolicy
) -> list[Span]:
    is_unsafe = annotated.outside & np.isin(annotated.terms, terms)
    equals_stem = annotated.ends - annotated.starts <= policy.stem_letters
    kinds = np.where(
        (np.isin(annotated.terms, to_remove) | equals_stem)[is_unsafe],
        REMOVED,
        GENERALIZED,
    )
    word_spans = map(
        Span,
        kinds.tolist(),
        annotated.starts[is_unsafe].tolist(),
        annotated.ends[is_unsafe].tolist(),
    )
    return sorted([*annotated.identifiers, *word_spans], key=lambda span: span.start)


def _mask_spans(text: str, spans: list[Span], policy: SanitizationPolicy) -> str:
    """Replace each span with its placeholder. Overlapping spans are merged into the first one."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            stem = f"{text[start:end][: policy.stem_letters]}*"
            parts += [
                text[cursor:start],
                stem if kind == GENERALIZED else f"<{kind.upper()}>",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
