"""An inverted trigram index and Boolean queries for prefiltering regex searches.

Any text matching ``AKIA[A-Z]+`` contains the trigrams ``aki`` and ``kia``, so only documents in both
posting lists need to be scanned (Cox, "Regular expression matching with a trigram index", 2012).
The index and queries are ASCII case-insensitive. A query may return false positives, but never
false negatives.
"""

import operator
import string
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substring,
    translate,
)

from reelkin.llm.documents import document_key, clean_text

# Expansion limits: the maximum strings per subpattern and characters per character class.
_MAX_STRINGS = 32
_MAX_CLASS_SIZE = 8


class Query(NamedTuple):
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        trigram_sets = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*trigram_sets)

    def holds_for(self, trigrams: Column) -> Column:
        """Build a predicate that evaluates the query against a document's array of trigrams."""
        predicates = (
            (
                array_contains(trigrams, part)
                if isinstance(part, str)
                else part.holds_for(trigrams)
            )
            for part in self.parts
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query that any matching text must satisfy, or ``MATCH_ALL`` if no trigram is required.

    The pattern must have the same semantics in Python, which parses it here, and Java, which runs it.
    """
    parsed = syntax.parse(pattern)
    if not parsed.getwidth()[0]:
        raise ValueError(
            f"The pattern {pattern!r} can match without taking a character."
        )
    return _analyze_sequence(parsed).query


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings that pair each three-byte ``trigram`` with every document ``key`` containing it.

    A full index can be written once, sorted by trigram, and reused for any search. For a one-off
    search, pass ``trigrams`` to build only the posting lists it needs.
    """
    lowercased = translate(clean_text(), string.ascii_uppercase, string.ascii_lowercase)
    texts = docs.select(
        document_key().alias("key"), lowercased.cast("binary").alias("bytes")
    )
    positions = explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    postings = texts.select("*", positions.alias("place")).select(
        substring("bytes", "place", 3).alias("trigram"), "key"
    )
    if trigrams is None:
        return postings.where(length("trigram") == 3).distinct()
    return postings.where(
        col("trigram").cast("string").isin(sorted(trigrams))
    ).distinct()


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each document ``key`` that matches any query, with one ``admitted`` flag per query."""
    query_trigrams = sorted(
        {trigram.encode() for query in queries for trigram in query.trigrams()}
    )
    postings = index.where(col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("key").agg(
        collect_set(col("trigram").cast("string")).alias("held")
    )
    match_flags = array(*(query.holds_for(col("held")) for query in queries))
    return doc_trigrams.select("key", match_flags.alias("admitted")).where(
        "array_contains(admitted, true)"
    )


class _RegexInfo(NamedTuple):
    """A subpattern's exact set of matching strings (``None`` if unknown or too large) and its query."""

    strings: set[str] | None
    query: Query = MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    queries = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)


def _build_strings_query(strings: set[str]) -> Query:
    trigram_sets = (
        frozenset(text[n : n + 3] for n in range(len(text) - 2)) for text in strings
    )
    return _any_of(Query(True, trigrams) for trigrams in trigram_sets)


def _analyze_sequence(items: Iterable[tuple]) -> _RegexInfo:
    """Analyze a concatenation, expanding runs of nodes into at most ``_MAX_STRINGS`` exact strings."""
    expansions, required, is_exact = {""}, [], True
    for info in (info for item in items for info in _analyze_node(*item)):
        if info.strings and len(expansions) * len(info.strings) <= _MAX_STRINGS:
            expansions = {
                prefix + suffix for prefix in expansions for suffix in info.strings
            }
        else:
            required += [_build_strings_query(expansions), info.query]
            expansions, is_exact = info.strings or {""}, False
    return _RegexInfo(
        expansions if is_exact else None,
        _all_of([*required, _build_strings_query(expansions)]),
    )


def _analyze_node(opcode, argument) -> list[_RegexInfo]:
    match opcode:
        case syntax.LITERAL:
            return [_RegexInfo(_expand_character_class([(opcode, argument)]))]
        case syntax.IN:
            return [_RegexInfo(_expand_character_class(argument))]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.SUBPATTERN:
            return [_analyze_sequence(argument[-1])]
        case syntax.BRANCH:
            strings, queries = zip(*map(_analyze_sequence, argument[1]))
            return [
                _RegexInfo(
                    set().union(*strings) if all(strings) else None, _any_of(queries)
                )
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats = argument[0]
            max_repeats = argument[1]
            body = _analyze_sequence(argument[2])
            if (min_repeats, max_repeats) == (0, 1) and body.strings:
                return [_RegexInfo(body.strings | {""})]
            # Repetitions beyond the third add no new trigrams.
            n_unrolled = min(min_repeats, 3)
            return [body] * n_unrolled + [_RegexInfo(None)] * (max_repeats > n_unrolled)
    return [_RegexInfo(None)]


def _expand_character_class(members: Iterable[tuple]) -> set[str] | None:
    """Return the class's lowercased characters, or ``None`` unless they form a small ASCII set."""
    chars = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        first, last = argument if opcode == syntax.RANGE else (argument, argument)
        if last >= 128:
            return None
        chars |= {chr(code).lower() for code in range(first, last + 1)}
    return chars if len(chars) <= _MAX_CLASS_SIZE else None
