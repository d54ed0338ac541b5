"""Tests for secret scanning. All credentials are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.jobs import secret_report
from reelkin.llm.secret_scans import BASE_RULES, DEFAULT_RULES, find_secrets
from reelkin.llm.trigrams import (
    MATCH_ALL,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from reelkin.workspace import materialize
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, add_conflicting_columns

PATTERNS = [
    *(rule.pattern for rule in DEFAULT_RULES),
    *"ab(cd)*ef a(bc)+d (abc|de)fgh ab{2,5}c x(abc)?yz a[bc]{4}d (?:ab.c|xyz)+q".split(),
    *r"\bfoo(?=bar)bar [^a]bcd é+abc (ab)\1cd a{3}|b{7}".split(),
]

EXAMPLE_SECRETS = {
    "pem": "-----BEGIN RSA PRIVATE KEY-----",
    "jwt": "eyJ" + "x" * 10 + ".eyJ" + "y" * 10 + ".zzz",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "login": "://nobody:not-real@",
    "upperhex": "0A" * 16,
}


def matches_query(query, text):
    results = (
        p in text if isinstance(p, str) else matches_query(p, text) for p in query.parts
    )
    return all(results) if query.needs_all else any(results)


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(build_trigram_query(pattern), brute_force.lower(text))


def test_query_contains_only_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query("api_?key").trigrams() == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "pik",
        "ike",
        "key",
    }
    assert (
        build_trigram_query("[0-9a-f]{16}") == build_trigram_query("abc|d") == MATCH_ALL
    )
    with pytest.raises(ValueError, match="without taking a character"):
        build_trigram_query("(abc)*")


def test_index_prunes_documents_missing_a_trigram(spark):
    docs = documents(
        spark, enumerate(["TOKEN", "tok oke ken", "tok ken", "", None, "AKIA"])
    )
    candidates_df = search_index(
        build_trigram_index(docs),
        [build_trigram_query("token"), build_trigram_query("AKIA")],
    )
    expected = [(0, [True, False]), (1, [True, False]), (5, [False, True])]
    assert_same_rows(candidates_df.select("key.doc_id", "admitted"), expected)


def test_spans_match_full_scan(spark, both_strategies):
    rng = random.Random(2)
    keywords = "token PassWord api_key apikey secret paſſword AKIA akia".split()
    fragments = [
        *keywords,
        *"==:: '\"\n😀",
        "short",
        "0123456789abcdef",
        "ABCDEFG",
        "deadbeef",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(300)]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (None, rows[1][1]),
        (400, "é token=0123456789abcdef " * 3_000),
    ]
    secrets_df = find_secrets(
        add_conflicting_columns(documents(spark, rows)), BASE_RULES
    )
    assert_same_rows(
        secrets_df, [(n, brute_force.secrets(text)) for n, text in set(rows)]
    )


def test_detects_additional_formats_with_materialized_index(spark):
    docs = documents(
        spark, enumerate(f"é {example} end" for example in EXAMPLE_SECRETS.values())
    )
    spans = [[(kind, 2, 2 + len(example))] for kind, example in EXAMPLE_SECRETS.items()]
    assert_same_rows(
        find_secrets(docs, index=materialize(build_trigram_index(docs))),
        enumerate(spans),
    )


def test_empty_input_returns_no_secrets(no_docs):
    assert find_secrets(no_docs).collect() == []


def test_secret_report_matches_brute_force(
    spark, medium_dir, medium_texts, executed_plans
):
    kinds = ["assign", "access", "hex"]
    expected = [
        (n, *brute_force.summarize_spans(brute_force.secrets(text), kinds))
        for n, text in medium_texts.items()
    ]
    assert_same_rows(secret_report(spark, medium_dir).drop("spans"), expected)
    assert not re.search("Python|InPandas|InArrow", executed_plans())
