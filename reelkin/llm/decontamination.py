"""Detect and remove benchmark-contaminated documents using only built-in Spark functions.

A benchmark is a table of ``item_id`` and ``text``. A *window* is a word n-gram of an item, or the
whole item if it has fewer than n words. Each distinct window is run as a phrase query against a
positional index of the documents. Items without words match nothing.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from reelkin.llm.documents import exclude_documents
from reelkin.llm.positional_index import (
    build_index,
    document_lengths,
    find_phrases,
    tokenize,
    term_of,
)
from reelkin.operators.joins import broadcast_if_small, many_to_many_join
from reelkin.workspace import materialize, release

WINDOW_WORDS = 10
SLOP = 2


class _SearchResult(NamedTuple):
    windows: DataFrame
    index: DataFrame
    matches: DataFrame


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and overlap with the benchmark.

    ``hits`` lists the word positions covered by an exact window match. ``items`` lists the ids of
    the exactly matched items, sorted as strings. ``near_items`` lists items with no exact match but
    with a window whose words are all within ``slop`` positions of their expected position. Items
    with a null id contribute hits but are not listed. Null text has no words, and rows with the
    same id and text are deduplicated.

    ``index`` can be a precomputed ``build_index`` result for the documents. If omitted, only the
    required posting lists are built.
    """
    windows, index, matches = _search_benchmark(
        docs, benchmark, window_words, slop, index
    )
    is_exact = col("drift") == 0
    hit_position = explode(sequence("start", expr("start + length - 1"))).alias(
        "position"
    )
    hits = matches.where(is_exact).select("key", hit_position).groupBy("key")
    hits = hits.agg(sort_array(collect_set("position")).alias("hits"))

    phrase_items = windows.select("phrase", "item_id").distinct()
    best_matches = matches.groupBy("key", "phrase").agg(F.min("drift").alias("drift"))
    item_id = col("item_id").cast("string")
    exact_items = collect_set(when(is_exact, item_id))
    items = many_to_many_join(
        best_matches, phrase_items, ["phrase"], "key", "item_id"
    ).groupBy("key")
    items = items.agg(
        sort_array(exact_items).alias("items"),
        sort_array(array_except(collect_set(item_id), exact_items)).alias("near_items"),
    )

    report = (
        document_lengths(index).join(hits, "key", "left").join(items, "key", "left")
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("hits", "items", "near_items")
    )
    return report.select("key.doc_id", "n_words", *array_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns.

    Duplicate rows are either all kept or all dropped.
    """
    _, index, matches = _search_benchmark(docs, benchmark, window_words, slop, None)
    release(index)
    return exclude_documents(docs, broadcast_if_small(matches.select("key").distinct()))


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    index: DataFrame | None,
) -> _SearchResult:
    items = benchmark.select(
        "item_id", transform(tokenize("text"), term_of).alias("terms")
    )
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    windows = items.where(size("terms") > 0).select("*", explode(starts).alias("first"))
    windows = windows.select(
        "item_id", F.slice("terms", "first", window_words).alias("terms")
    )
    windows = materialize(windows.withColumn("phrase", xxhash64("terms")))

    phrases = windows.select("phrase", posexplode("terms").alias("offset", "term"))
    phrases = materialize(phrases.distinct())
    if index is None:
        index = materialize(build_index(docs, phrases))
    return _SearchResult(windows, index, find_phrases(index, phrases, slop))
