"""Detect and group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are split into blocks. Two that differ in at most ``k`` bits agree on all but at most
``k`` blocks, so a join on the other blocks yields candidate pairs, whose distance is then verified
(Manku et al., "Detecting near-duplicates for web crawling", 2007). Exact duplicates share a
fingerprint, which is joined only once. Oversized buckets are split recursively on the bits in which
their members may differ, so no task compares a large group pairwise and no matching pair is missed.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from reelkin.llm.documents import (
    WHITESPACE,
    document_key,
    split_lowercase_words,
    unique_column_name,
    clean_text,
    exclude_documents,
)
from reelkin.operators.components import connected_components
from reelkin.operators.joins import broadcast_if_small, skew_aware_left_join
from reelkin.operators.ranking import first_per_group
from reelkin.small_tables import create_df_from_rows
from reelkin.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Maximum number of fingerprints compared pairwise within a bucket.
BUCKET_SIZE = 128

# Number of blocks in a join key. At distance 2 they cover 38 bits, which keeps random collisions
# rare even with a hundred billion fingerprints.
_SHARED_BLOCKS = 3


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``key`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. Text with fewer than ``shingle_words``
    words forms one shingle, and text with no words has fingerprint 0. ``n_rows`` is the number of
    rows with the same key.
    """
    words = col("words")
    tokenized = docs.select(
        document_key().alias("key"),
        split_lowercase_words(clean_text(), WHITESPACE).alias("words"),
    )
    shingle_starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
    shingles = tokenized.select("key.*", words, explode(shingle_starts).alias("first"))
    shingle = concat_ws(
        " ", *(get(words, col("first") + n) for n in range(shingle_words))
    )
    shingle_hash = when(size(words) > 0, xxhash64(shingle)).otherwise(0)
    hashed = shingles.withColumn("hash", shingle_hash)

    # Each 64-bit sum packs two 32-bit counters, for hash bits n and n + 32.
    sums = (
        F.sum(shiftrightunsigned("hash", n).bitwiseAND(1 << 32 | 1)) for n in range(32)
    )
    bit_counts = hashed.groupBy("doc_id", "digest").agg(
        array(*sums).alias("sums"),
        count("*").alias("n_shingles"),
        count_if(col("first") == 0).alias("n_rows"),
    )
    majority_bits = expr(
        """aggregate(sequence(0, 63), 0L, (bits, n) -> bits | shiftleft(
            bigint(2 * (shiftright(sums[n % 32], n - n % 32) & 4294967295) > n_shingles), n))"""
    )
    key = struct("doc_id", "digest").alias("key")
    return bit_counts.select(key, majority_bits.alias("fingerprint"), "n_rows")


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return fingerprint pairs ``high > low`` within ``max_distance`` bits. Pairs may repeat."""
    spark = fingerprints.sparkSession
    # Fingerprints in the same bucket agree on all bits outside its ``free`` mask.
    bucket_cols = ["free", "shared"]
    pending = fingerprints.select(
        "fingerprint", lit(-1).cast("long").alias("free")
    ).distinct()
    masks, pairs = [-1], []
    while masks:
        splits = [
            (mask, submask)
            for mask in masks
            for submask in _build_block_masks(mask, max_distance)
        ]
        splits = broadcast_if_small(
            create_df_from_rows(spark, splits, "free long, part long").coalesce(1)
        )
        entries = materialize(pending).join(splits, "free")
        entries = entries.selectExpr(
            "fingerprint", "part AS free", "fingerprint & ~part AS shared"
        )
        if len(masks) > 1:
            # Deduplicate, since different parent buckets can produce the same child bucket.
            entries = materialize(entries.distinct())

        sizes = entries.groupBy(*bucket_cols).count()
        oversized = sizes.where(col("count") > max(bucket_size, 1 << max_distance))
        oversized = broadcast_if_small(oversized.select(*bucket_cols))
        small_buckets = entries.join(oversized, bucket_cols, "left_anti")
        high, low = (
            small_buckets.withColumnRenamed("fingerprint", name)
            for name in ("high", "low")
        )
        pair_filter = f"high > low AND bit_count(high ^ low) <= {max_distance}"
        pairs.append(
            high.join(low.hint("merge"), bucket_cols)
            .where(pair_filter)
            .select("high", "low")
        )

        pending = entries.join(oversized, bucket_cols, "left_semi").drop("shared")
        masks = [mask for (mask,) in oversized.select("free").distinct().collect()]
    return reduce(DataFrame.union, pairs)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Rows with the same id and text are deduplicated. Texts with no words are duplicates of each other.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    labeled = skew_aware_left_join(members, materialize(component_ids), ["root"])
    return labeled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, then by the other columns.
    Texts are shuffled only if the keys of the dropped documents are too many to broadcast.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    canonical = first_per_group(
        members, ["root"], [asc_nulls_last("key.doc_id"), "key.digest"]
    )
    canonical = materialize(canonical.select("key", "n_rows"))
    excluded_keys = members.join(
        canonical.where("n_rows = 1"), "key", "left_anti"
    ).select("key")
    unique_docs = exclude_documents(docs, broadcast_if_small(excluded_keys))
    duplicate_keys = canonical.where("n_rows > 1")
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(_deduplicate_by_key(docs, duplicate_keys))
    )


def _deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row for each ``key`` in ``keys``. Each task deduplicates locally first."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "turn")
    target_keys = broadcast_if_small(keys.select(col("key").alias(key_col)))
    rows = docs.withColumn(key_col, document_key()).join(
        target_keys, key_col, "left_semi"
    )
    tiebreakers = (
        col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns
    )
    window = Window.partitionBy(key_col).orderBy(struct(*tiebreakers).cast("string"))
    return (
        rows.withColumn(rank_col, row_number().over(window))
        .where(f"{rank_col} = 1")
        .drop(key_col, rank_col)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``key`` and ``fingerprint``, with its component's smallest fingerprint as ``root``."""
    fingerprints = materialize(simhash_fingerprints(docs, shingle_words))
    roots = connected_components(find_near_duplicate_pairs(fingerprints, max_distance))
    roots = roots.withColumnRenamed("node", "fingerprint")
    members = skew_aware_left_join(fingerprints, roots, ["fingerprint"])
    return materialize(members.withColumn("root", coalesce("root", "fingerprint")))


def _build_block_masks(mask: int, max_distance: int) -> set[int]:
    """Split ``mask`` round-robin into blocks and return every union of ``max_distance`` blocks."""
    bits = [bit for bit in (*(1 << n for n in range(63)), -1 << 63) if mask & bit]
    n_blocks = max_distance + _SHARED_BLOCKS
    blocks = [sum(bits[n::n_blocks]) for n in range(n_blocks)]
    return {sum(subset) for subset in combinations(blocks, max_distance)}
