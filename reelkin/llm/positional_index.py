"""A positional inverted index with phrase and proximity search.

The index is a table of postings. A phrase search begins with the rarest word: its positions, minus
its offset in the phrase, are the only candidate start positions. Intersecting with the next rarest
word removes nearly all false positives, so the long posting lists of frequent words are read only
for the remaining documents. Words are stored as 64-bit hashes.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from reelkin.llm.documents import document_key, split_lowercase_words, clean_text
from reelkin.operators.joins import (
    broadcast_or_skew_join,
    broadcast_if_small,
    many_to_many_join,
)
from reelkin.workspace import materialize_iteration, materialize

_SEPARATORS = "".join(
    character
    for character in map(chr, range(128))
    if character not in string.ascii_letters + string.digits
)

# Postings are joined on buckets of this many positions. A slop window usually fits in one bucket.
_POSITION_BUCKET_SIZE = 64

_MATCH_COLUMNS = ["key", "phrase", "start", "length"]


def tokenize(text: Column | str) -> Column:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A to Z."""
    return split_lowercase_words(clean_text(text), _SEPARATORS)


def term_of(word: Column) -> Column:
    """Hash a word to its ``term`` in the index."""
    return xxhash64(word)


def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build one posting per word: its ``term``, document ``key`` and zero-based ``position``.

    An empty word is appended to each document as an end marker. A full index can be written once,
    sorted by term, and reused for any search. For a one-off search, pass ``terms`` to keep only the
    posting lists in its ``term`` column.
    """
    words = posexplode(array_append(tokenize("text"), "")).alias("position", "word")
    tokens = docs.select(document_key().alias("key"), "text").select("key", words)
    postings = tokens.select(term_of(col("word")).alias("term"), "key", "position")
    if terms is None:
        return postings
    end_marker = docs.sparkSession.range(0, 1, numPartitions=1).select(term_of(lit("")))
    return _filter_postings(postings, terms.select("term").union(end_marker))


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the ``key`` and ``n_words`` of every indexed document."""
    end_markers = index.where(col("term") == term_of(lit("")))
    return end_markers.groupBy("key").agg(
        F.max("position").cast("long").alias("n_words")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return all phrase matches as ``key``, ``phrase``, ``start``, ``length`` and ``drift``.

    ``phrases`` has one row per word, with its ``phrase``, ``offset`` and ``term``. A phrase matches
    if every word is within ``slop`` positions of its expected position relative to the rarest word.
    ``drift`` is the maximum of those distances, so it is 0 for an exact match.
    """
    posting_counts = (
        _filter_postings(index, phrases)
        .groupBy("term")
        .agg(count("*").alias("n_postings"))
    )
    phrase_window = Window.partitionBy("phrase")
    words = materialize(
        broadcast_or_skew_join(phrases, posting_counts, ["term"]).select(
            "phrase",
            "offset",
            "term",
            count("*").over(phrase_window).alias("length"),
            row_number()
            .over(phrase_window.orderBy("n_postings", "offset"))
            .alias("rarity"),
        )
    )
    rarest_words = words.where(col("rarity") == 1)
    anchors = many_to_many_join(index, rarest_words, ["term"], "key", "phrase")
    initial_cols = {"start": col("position") - col("offset"), "drift": lit(0)}
    matches = materialize(
        anchors.withColumns(initial_cols).select(*_MATCH_COLUMNS, "drift").distinct()
    )
    for min_rank, max_rank in ((2, lit(2)), (3, col("length"))):
        next_words = words.where(col("rarity").between(min_rank, max_rank))
        verified = _intersect_postings(matches, next_words, index, slop).where(
            col("n_found") > max_rank - min_rank
        )
        complete = matches.where(col("length") < min_rank)
        matches = materialize_iteration(
            matches, verified.select(*matches.columns).union(complete)
        )
    return matches


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Filter postings to the given terms, without shuffling the posting lists of frequent words."""
    query_terms = terms.select("term", lit(True).alias("wanted")).distinct()
    return (
        broadcast_or_skew_join(postings, query_terms, ["term"])
        .where("wanted")
        .drop("wanted")
    )


def _position_bucket(position: Column) -> Column:
    return floor(position / _POSITION_BUCKET_SIZE)


def _intersect_postings(
    matches: DataFrame, words: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """Count, as ``n_found``, each match's ``words`` within ``slop`` of their expected positions."""
    words = words.select("phrase", "offset", "term")
    expected = many_to_many_join(matches, words, ["phrase"], "key", "offset")
    expected = expected.withColumn("due", col("start") + col("offset"))
    buckets = sequence(
        _position_bucket(col("due") - slop), _position_bucket(col("due") + slop)
    )
    probes = expected.withColumn("stretch", explode(buckets))
    candidate_docs = broadcast_if_small(matches.select("key").distinct())
    postings = _filter_postings(index, expected).join(
        candidate_docs, "key", "left_semi"
    )
    postings = postings.withColumn("stretch", _position_bucket(col("position")))

    # The join key includes the document and position bucket, so frequent words cause no skew.
    distance = F.abs(col("position") - col("due"))
    hits = probes.join(postings, ["key", "stretch", "term"]).where(distance <= slop)
    min_drift = F.min(greatest("drift", distance)).alias("drift")
    by_match = (
        hits.groupBy(*_MATCH_COLUMNS, "offset").agg(min_drift).groupBy(*_MATCH_COLUMNS)
    )
    return by_match.agg(F.max("drift").alias("drift"), count("*").alias("n_found"))
