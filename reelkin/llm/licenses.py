"""Detect each file's license from its own notice or the nearest license file in its directory tree.

Candidate passages are compared with license templates by TF-IDF cosine similarity. Vectors are
stored as one row per term, so the cosine is a join on the term followed by a sum. Inverse document
frequencies are computed over the templates. Passages are deduplicated before scoring. A license
without a template is misclassified as a similar license that has one, so pass templates for all
licenses that must be distinguished.

A file's candidate passages are its full text, paragraphs, lines and headers. A passage is skipped
only if too few of its words appear in any template for it to reach the minimum similarity.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    array_union,
    coalesce,
    col,
    concat,
    count,
    desc,
    exists,
    explode,
    flatten,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from reelkin.llm.documents import document_key, clean_text
from reelkin.llm.license_templates import RIGHTS_RESERVED, builtin_templates
from reelkin.operators.joins import broadcast_or_skew_join, many_to_many_join
from reelkin.operators.ranking import first_per_group
from reelkin.workspace import materialize

MIN_SIMILARITY = 0.7

# Assigned to a license file that matches no template, and to the files that inherit from it.
UNRECOGNIZED = "NOASSERTION"

LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying)([-_.][^/]*)?$"
_SOURCE_FILE_PATTERN = (
    r"(?i)\.(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|scala|sh|ts)$"
)

# Paragraphs with these keywords are concatenated into an extra passage. No passage is filtered out.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|permission|warrant|redistribut|public domain|cc0"
)
# A line containing only comment markers and whitespace.
_PARAGRAPH_BREAK_PATTERN = r"\n[\s#*/;%!-]*\n"
_TERM_PATTERN = r"\d+(?:\.\d+)?|\p{L}+"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``repo`` and ``path`` with its ``license`` and provenance.

    ``origin`` is ``notice`` for a match anywhere in the file's own ``text``, ``license file``, or
    ``inherited`` from the license file at ``declared_in``: the nearest one in the file's directory
    or an ancestor in the same ``repo``. ``similarity`` is the cosine of the selected match. All
    four columns are null if no license applies, e.g. for a null or empty text with none to inherit.

    A null repo is treated as its own repo, and a file with a null path inherits nothing. If a
    directory has several license files, the best match wins, with ties broken by path. Duplicate
    rows are preserved.
    """
    templates = (
        builtin_templates(files.sparkSession) if templates is None else templates
    )
    path = col("path")
    is_license_file = coalesce(
        path.rlike(LICENSE_FILE_PATTERN) & ~path.rlike(_SOURCE_FILE_PATTERN), lit(False)
    )
    scanned = files.select(
        document_key().alias("key"),
        "repo",
        "path",
        is_license_file.alias("is_license_file"),
        clean_text().alias("text"),
    )
    passages = _extract_candidate_passages(_build_prefilter(templates, min_similarity))
    scanned = materialize(scanned.withColumn("passages", passages).drop("text"))
    best_matches = _select_best_matches(scanned, templates, min_similarity)
    detected = broadcast_or_skew_join(
        scanned.drop("passages"), best_matches, ["key", "is_license_file"]
    )
    fallback = when(col("is_license_file"), UNRECOGNIZED)
    return _inherit_directory_licenses(
        materialize(detected.withColumn("license", coalesce("license", fallback)))
    )


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``license`` and ``similarity`` of the closest template for each passage.

    ``passages`` has a ``passage`` id and its ``text``. ``evidence`` is how much of the template's
    weight the passage matches. Ties are broken by license name, and passages that share no term
    with any template are omitted.
    """
    templates = templates.where(col("license").isNotNull())
    templates = templates.select("license", clean_text().alias("text")).distinct()
    templates = materialize(
        templates.withColumn("template", xxhash64("license", "text"))
    )
    template_counts = _count_terms(templates, "template", "license")
    doc_freqs = materialize(
        template_counts.groupBy("term").agg(count("*").alias("n_templates"))
    )
    idf = 1 + log((1 + templates.count()) / (1 + coalesce("n_templates", lit(0))))

    def compute_tfidf(counts: DataFrame, id_col: str) -> DataFrame:
        weighted = broadcast_or_skew_join(counts, doc_freqs, ["term"]).withColumn(
            "w", (1 + log("n")) * idf
        )
        norm = sqrt(F.sum(col("w") ** 2).over(Window.partitionBy(id_col)))
        normalized_cols = {f"{id_col}_weight": col("w") / norm, f"{id_col}_norm": norm}
        return weighted.withColumns(normalized_cols).drop("n", "n_templates", "w")

    passage_vectors = materialize(
        compute_tfidf(_count_terms(passages, "passage"), "passage")
    )
    joined = many_to_many_join(
        passage_vectors,
        compute_tfidf(template_counts, "template"),
        ["term"],
        "passage",
        "template",
    )
    cosine = F.sum(col("passage_weight") * col("template_weight"))
    scores = joined.groupBy("passage", "template", "license").agg(
        F.round(cosine, 9).alias("similarity"),
        F.round(cosine * F.max("template_norm"), 6).alias("evidence"),
    )
    order = [desc("similarity"), "license", "template"]
    return first_per_group(scores, ["passage"], order).drop("template")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    words = explode(_tokenize(col("text"))).alias("word")
    terms = texts.select(*keys, words).groupBy(*keys, xxhash64("word").alias("term"))
    return terms.agg(count("*").alias("n"))


def _build_prefilter(
    templates: DataFrame, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a predicate that accepts every text that can reach ``min_similarity`` with a template.

    The squared cosine is bounded by the fraction of the text's squared weights that falls on the
    template vocabulary. In units of the maximum IDF, which all out-of-vocabulary (OOV) terms have,
    a vocabulary term occurring ``n`` times adds at most ``(1 + log(n)) ** 2 <= 2 * n - 1``, and an
    OOV term adds at least 1.
    """
    vocab_rows = templates.select(explode(_tokenize(clean_text()))).distinct().collect()
    vocab = [term for (term,) in vocab_rows]
    min_fraction = max(min_similarity, 0) ** 2

    def has_enough_overlap(words: Column) -> Column:
        def meets_threshold(known_words: Column) -> Column:
            n_known = array_size(array_distinct(known_words))
            n_oov = array_size(array_distinct(words)) - n_known
            weight = 2 * array_size(known_words) - n_known
            return (weight > 0) & (weight >= min_fraction * (weight + n_oov))

        # A single-element array binds the expression to a lambda variable, so it is evaluated once.
        return exists(array(F.filter(words, lambda w: w.isin(vocab))), meets_threshold)

    return lambda text: exists(array(_tokenize(text)), has_enough_overlap)


def _extract_candidate_passages(prefilter: Callable[[Column], Column]) -> Column:
    """Return the passages that pass ``prefilter``: full ``text``, paragraphs, lines and headers.

    One header concatenates the paragraphs that pass the prefilter, and the other concatenates
    those that contain legal keywords.
    """
    text = col("text")
    paragraphs = split(text, _PARAGRAPH_BREAK_PATTERN)
    legal_paragraphs = F.filter(
        paragraphs, lambda paragraph: paragraph.rlike(_LEGAL_KEYWORD_PATTERN)
    )

    def add_other_passages(candidates: Column) -> Column:
        text_and_headers = array(
            text,
            *(array_join(header, "\n\n") for header in (candidates, legal_paragraphs)),
        )
        other_passages = array_except(
            concat(text_and_headers, split(text, "\n")), paragraphs
        )
        return array_union(candidates, F.filter(other_passages, prefilter))

    return flatten(
        transform(array(F.filter(paragraphs, prefilter)), add_other_passages)
    )


def _select_best_matches(
    scanned: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Select the best license match among each file's ``passages``.

    The match with the highest evidence wins. ``RIGHTS_RESERVED`` is selected only if no other
    license matches.
    """
    passages = scanned.select(
        "key", "is_license_file", explode("passages").alias("text")
    )
    passages = materialize(passages.withColumn("passage", xxhash64("text")))

    scores = match_templates(passages.select("passage", "text").distinct(), templates)
    scores = scores.where(col("similarity") >= min_similarity)
    matches = broadcast_or_skew_join(passages.drop("text"), scores, ["passage"]).where(
        col("license").isNotNull()
    )
    order = [col("license") == RIGHTS_RESERVED, desc("evidence"), "license", "passage"]
    best_matches = first_per_group(matches, ["key", "is_license_file"], order)
    return best_matches.select("key", "is_license_file", "license", "similarity")


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licenses from the nearest license file, joining ancestors once per folder."""
    folders = array_remove(split(regexp_replace("path", "[^/]*$", ""), "/"), "")
    files = files.withColumn("folders", array_remove(folders, "."))

    def hash_folder(path_parts: Column) -> Column:
        return when(path_parts.isNotNull(), xxhash64(xxhash64("repo"), path_parts))

    files = files.withColumn("folder", hash_folder(col("folders")))
    declared = struct("license", "similarity", "path").alias("declared")
    order = [desc("similarity"), "path", "license"]
    folder_licenses = first_per_group(files.where("is_license_file"), ["folder"], order)
    folder_licenses = folder_licenses.select(col("folder").alias("ancestor"), declared)

    depths = explode(sequence(lit(0), array_size("folders"))).alias("depth")
    hierarchy = files.select("repo", "folders", "folder").distinct().select("*", depths)
    ancestor = hash_folder(F.slice("folders", 1, "depth")).alias("ancestor")
    ancestor_licenses = broadcast_or_skew_join(
        hierarchy.select("folder", "depth", ancestor), folder_licenses, ["ancestor"]
    )
    nearest = first_per_group(
        ancestor_licenses.where("declared IS NOT NULL"), ["folder"], [desc("depth")]
    )

    has_own_license = col("license").isNotNull()
    resolved = when(has_own_license, declared).otherwise(col("declared"))
    origin = (
        when(col("is_license_file"), "license file")
        .when(has_own_license, "notice")
        .when(col("declared").isNotNull(), "inherited")
    )
    return broadcast_or_skew_join(
        files, nearest.select("folder", "declared"), ["folder"]
    ).select(
        "key.doc_id",
        "repo",
        "path",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        origin.alias("origin"),
        resolved["path"].alias("declared_in"),
    )
