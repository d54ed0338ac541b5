"""Scan documents for passwords, keys and tokens using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on
those. A rule with no required trigram falls back to a full scan.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    collect_list,
    flatten,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelkin.llm.documents import document_key, clean_text
from reelkin.llm.trigrams import (
    MATCH_ALL,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from reelkin.operators.joins import broadcast_if_small


class SecretRule(NamedTuple):
    """A detection rule. Matches whose capture ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Values assigned to a name that suggests a secret, cloud access key ids, and hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus other publicly documented credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("login", r"://[A-Za-z0-9._%-]+:[A-Za-z0-9._%!$*+=~-]{6,}@"),
    SecretRule("upperhex", r"[0-9A-F]{32,}"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its ``spans``: the ``kind``, ``start`` and ``end`` of every match.

    Matches of one rule are leftmost and non-overlapping, but matches of different rules may overlap.
    Offsets are zero-based code points, with an exclusive end. Spans are sorted by start, then by rule
    order. Null or empty text has no spans, and rows with the same id and text are deduplicated.

    ``index`` may be the stored output of ``build_trigram_index`` for ``docs``. If it is omitted, only
    the required posting lists are built.
    """
    texts = docs.select(document_key().alias("key"), clean_text().alias("text"))
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if queries:
        if index is None:
            index = build_trigram_index(
                docs, set().union(*(q.trigrams() for q in queries.values()))
            )
        texts = texts.join(
            broadcast_if_small(search_index(index, list(queries.values()))),
            "key",
            "left",
        )
    candidate_flags = {rule_id: col("admitted")[i] for i, rule_id in enumerate(queries)}
    rule_matches = (
        when(candidate_flags.get(rule_id, lit(True)), _extract_matches(rule, rule_id))
        for rule_id, rule in enumerate(rules)
    )
    matches = texts.select(
        "key", inline_outer(flatten(array_compact(array(*rule_matches))))
    )
    return _matches_to_spans(matches, [rule.kind for rule in rules])


def _extract_matches(rule: SecretRule, rule_id: int) -> Column:
    """Return an array of the rule's matches, or null if there are none.

    Spark does not return match offsets, so each match records its distance from the previous one.
    """
    text, pattern = col("text"), lit(rule.pattern)
    matches = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def measure_match(match: Column, position: Column) -> Column:
        return struct(
            lit(rule_id).alias("rule"),
            position.alias("place"),
            (length(match["gap"]) + length(match["match"])).alias("advance"),
            when(
                length(match["value"]) >= rule.min_length, length(match["match"])
            ).alias("size"),
        )

    return when(text.rlike(rule.pattern), transform(matches, measure_match))


def _matches_to_spans(matches: DataFrame, kinds: list[str]) -> DataFrame:
    """Convert relative match offsets to absolute spans with a running sum.

    Only numeric columns are shuffled, and each group holds the matches of a single document.
    """
    matches = matches.repartition("key").distinct()
    end = F.sum("advance").over(Window.partitionBy("key", "rule").orderBy("place"))
    span = struct((col("end") - col("size")).alias("start"), "rule", "end")
    sorted_spans = sort_array(collect_list(when(col("size").isNotNull(), span)))

    def label_span(raw_span: Column) -> Column:
        kind = lit(kinds)[raw_span["rule"]].alias("kind")
        return struct(
            kind, raw_span["start"].alias("start"), raw_span["end"].alias("end")
        )

    doc_spans = (
        matches.withColumn("end", end).groupBy("key").agg(sorted_spans.alias("spans"))
    )
    return doc_spans.select("key.doc_id", transform("spans", label_span).alias("spans"))
