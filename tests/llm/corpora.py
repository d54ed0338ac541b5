"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "rank",
    "Fingerprint",
    "quality",
    "unsafe",
    "spans",
    "a.b`c",
]

_SYLLABLES = "th er on an re he in ed nd ha".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "ÉCOLE École école İstanbul ß ΟΔΟΣ",
    "nul\0inside and no-break space\x1cand\x85more",
    "😀 outside 𝔘 the basic plane 😀",
    "日本語の文章には空白がありません。",
    "x" * 5_000,
    "again " * 3_000,
]


def generate_text(seed, n_words):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def table(spark, rows, schema):
    column_names = [field.split()[0] for field in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=column_names), schema
    ).coalesce(2)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    doc_rows = [
        (doc_id, text, "en", "site", text and len(text) or None)
        for doc_id, text in rows
    ]
    return table(spark, doc_rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return ``(doc_id, text)`` edge cases, including a long text, null ids and duplicate ids/rows."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 1_000),
        (1_100, generate_text("long", 60_000)),
        (None, generate_text("no id", 30)),
        (None, None),
        (-5, generate_text("first of one id", 30)),
        (-5, generate_text("second of one id", 30)),
        *[(2**62, generate_text("repeated", 30))] * 2,
    ]


def add_conflicting_columns(docs):
    extra_exprs = (
        f"'{name}' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS
    )
    return docs.selectExpr("*", *extra_exprs)
