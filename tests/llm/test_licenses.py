import math
from collections import Counter

import pytest

from reelkin.llm.license_templates import (
    RIGHTS_RESERVED,
    builtin_templates,
    read_templates,
)
from reelkin.llm.licenses import UNRECOGNIZED, match_templates, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, table, add_conflicting_columns

FILES_SCHEMA = "doc_id long, repo string, path string, text string"

# The copyright holder in these notices is fictional.
MIT = "Copyright (c) 2020 Example Ltd.\nAll rights reserved.\n\nReleased under the MIT License."
APACHE_HEADER = "    Apache License\n  Version 2.0, January 2004\n\n1. Definitions.\n"
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
import os
"""
LONG_TEXT_WITH_LICENSE_FOOTER = (
    generate_text(1, 50_000) + "\nLicensed under CC BY-NC 4.0."
)


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark, both_strategies):
    cases = [
        ((1, "a", "LICENSE", MIT), ("MIT", "license file", "LICENSE")),
        ((2, "a", "main.py", "pass"), ("MIT", "inherited", "LICENSE")),
        (
            (3, "a", "lib/COPYING.txt", APACHE_HEADER),
            ("Apache-2.0", "license file", "lib/COPYING.txt"),
        ),
        (
            (4, "a", "./lib//deep/er/x.c", None),
            ("Apache-2.0", "inherited", "lib/COPYING.txt"),
        ),
        ((5, "a", "lib/tool.py", GPL_HEADER), ("GPL-2.0", "notice", "lib/tool.py")),
        ((6, "a", "library/y.c", ""), ("MIT", "inherited", "LICENSE")),
        ((7, "a", "lib/LICENSE", None), (UNRECOGNIZED, "license file", "lib/LICENSE")),
        (
            (8, "a", "own/LICENCE", "Ask us first."),
            (UNRECOGNIZED, "license file", "own/LICENCE"),
        ),
        ((9, "a", "own/z.c", "int z;"), (UNRECOGNIZED, "inherited", "own/LICENCE")),
        (
            (10, "a", "src/license.py", "check(license)"),
            ("MIT", "inherited", "LICENSE"),
        ),
        ((11, "b", "lib/x.c", "They lost their driving license."), (None, None, None)),
        (
            (12, "b", "essay.txt", LONG_TEXT_WITH_LICENSE_FOOTER),
            ("CC-BY-NC-4.0", "notice", "essay.txt"),
        ),
        (
            (13, "b", "note", "All rights reserved."),
            (RIGHTS_RESERVED, "notice", "note"),
        ),
        ((14, "a", None, "pass"), (None, None, None)),
        ((None, None, "LICENSE-B", MIT), ("MIT", "license file", "LICENSE-B")),
        (
            (None, None, "LICENSE-A", APACHE_HEADER),
            ("Apache-2.0", "license file", "LICENSE-A"),
        ),
        *[((15, None, "x/y", "pass"), ("Apache-2.0", "inherited", "LICENSE-A"))] * 2,
    ]
    files = add_conflicting_columns(
        table(spark, [file for file, _ in cases], FILES_SCHEMA)
    )
    expected = [(*file[:3], *license_info) for file, license_info in cases]
    assert_same_rows(scan_licenses(files).drop("similarity"), expected)


def assert_detected_as_notices(spark, templates):
    indexed_templates = list(enumerate(templates.collect()))
    files = [
        (
            i,
            "a",
            f"{i}.txt",
            f"{generate_text(i, 60)}\n{t.text}\n{generate_text(0, 30)}",
        )
        for i, t in indexed_templates
    ]
    actual = scan_licenses(
        table(spark, [*files, (-1, "a", "LICENSE", MIT)], FILES_SCHEMA), templates
    )
    actual = actual.where("doc_id >= 0").select("doc_id", "license", "origin")
    assert_same_rows(
        actual, [(i, template.license, "notice") for i, template in indexed_templates]
    )


def test_every_builtin_template_is_detected_as_a_notice(spark):
    assert_detected_as_notices(spark, builtin_templates(spark))


def test_custom_templates_are_detected_without_license_keywords(spark):
    # These licenses are fictional.
    templates = [
        ("Tea", "Do as you like, and buy me a tea."),
        ("Frei", "Nutzung für alle frei."),
    ]
    assert_detected_as_notices(
        spark, table(spark, templates, "license string, text string")
    )


def test_similarities_match_reference_tfidf_cosine(spark, tmp_path):
    templates = {f"L{n}": generate_text(n, 40).replace(".", "") for n in range(5)}
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)
    passages = [(n, generate_text(n, 25 + 5 * n).replace(".", "")) for n in range(8)]
    doc_freq = Counter(
        word for text in templates.values() for word in set(text.split())
    )

    def tfidf_vector(text):
        counts = Counter(text.split()).items()
        return {
            w: (1 + math.log(tf)) * (1 + math.log(6 / (1 + doc_freq[w])))
            for w, tf in counts
        }

    def cosine_similarity(a, b):
        dot = sum(weight * b.get(word, 0) for word, weight in a.items())
        return dot / math.hypot(*a.values()) / math.hypot(*b.values())

    passages_df = table(
        spark, [*passages, (8, "xyz"), (9, None)], "passage long, text string"
    )
    actual = sorted(
        match_templates(passages_df, read_templates(spark, str(tmp_path))).collect()
    )
    for (_, text), row in zip(passages, actual, strict=True):
        best_match = max(
            (cosine_similarity(tfidf_vector(text), tfidf_vector(t)), name)
            for name, t in templates.items()
        )
        assert (row.similarity, row.license) == (
            pytest.approx(best_match[0]),
            best_match[1],
        )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).collect() == []
