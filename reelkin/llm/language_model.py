"""Score documents with a hashed maximum-entropy language model trained on the corpus.

Text is tokenized by lowercasing ASCII letters, splitting on ASCII whitespace and appending an end
token. Each training word has its own *symbol*, used as both context and target, and ``maxent``
predicts it from the previous three with a softmax over the full vocabulary. The softmax is factored
by *class*: each frequent word has its own class, and the rest are classed by two-letter suffix.

The vocabulary and weights grow with the corpus. Those of the most frequent words are broadcast to
every worker, at 40 to 56 bytes per word. For the remaining words the softmax has one more level:
the shared model predicts a word group within the class, and ``rare_words`` predicts the word within
that group.

Training uses iterative parameter mixing (McDonald et al., "Distributed training strategies for the
structured perceptron", 2010). Documents are hash-partitioned into shards. In each step, a subset of
the shards independently runs gradient updates from the current weights, and the results are
averaged. The model therefore depends only on the documents, not on their order or partitioning.
The exception is when many rows share one id: they may be identical, so they are sharded by a
nondeterministic salt.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from reelkin import settings
from reelkin.llm import rare_words
from reelkin.llm.batches import Ragged, Words, slice_by_bytes, map_text_batches
from reelkin.llm.documents import select_id_and_text, row_salt
from reelkin.llm.maxent import N_CLASSES, BRANCHING_FACTOR, Events, Maxent
from reelkin.llm.rare_words import concat_tokens_by_group
from reelkin.operators.joins import broadcast_if_small
from reelkin.workspace import materialize, release

# Additive smoothing, so that tokens unseen in training have a nonzero probability.
SMOOTHING = 0.5
SUFFIX_LENGTH = 2
MIN_HASH_BITS = 16
WEIGHTS_PER_WORD = 4
MIXING_STEPS = 2
SHARD_TOKENS = 4_000_000
# Maximum words broadcast to every worker, and target training tokens per rare-word group.
MAX_SHARED_WORDS = 1_000_000
GROUP_TOKENS = 100_000

# Words never contain uppercase ASCII letters, so these sentinels cannot collide with one.
_END_TOKEN = "END"
_SUFFIX_MARKER = "E"

# Batch size for word counting. Counting uses little memory, and larger batches pre-aggregate more.
_WORD_COUNT_BATCH_BYTES = 16 << 20
_OWN_CLASSES = N_CLASSES // 2
# Maximum size of a word used as a class name.
_MAX_WORD_BYTES = 40
# Weights are shuffled in this many blocks; a task sums one block from at most _FAN_IN shards.
_N_WEIGHT_BLOCKS = 256
_FAN_IN = 1_024
# Ids with more rows than this are salted, since identical rows would all hash to the same shard.
_MAX_REPEATS = 64
# Shard output: sums for each weight block, plus each group's tokens under a negative block id.
_SHARD_OUTPUT_SCHEMA = "block long, sums binary, group long, tokens binary"


class Vocabulary(NamedTuple):
    """Symbol table: one unknown word per class, then shared words in ``keys`` order, then groups.

    ``keys`` holds 64-bit word hashes. ``counts`` holds each symbol's training frequency and
    ``classes`` its class. A class's non-shared words are hash-partitioned by key into its
    ``n_groups`` groups, if it has any.
    """

    class_names: pa.Array
    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    n_groups: np.ndarray

    @property
    def first_group(self) -> int:
        """The symbol id of the first rare-word group."""
        return N_CLASSES + len(self.keys)

    def events(self, words: Words) -> Events:
        """Encode each word as a symbol with its context. Rare words use their key as context."""
        return self._events(words, words.hashes())

    def events_and_rare_tokens(self, words: Words) -> tuple[Events, pa.Array]:
        """Return the ``events`` and each text's rare-word tokens (``rare_words.TOKENS_SCHEMA``)."""
        keys = words.hashes()
        events = self._events(words, keys)
        positions = np.flatnonzero(events.symbols >= self.first_group)
        rare_positions = Ragged(positions, positions.searchsorted(words.codes.offsets))
        return events, rare_words.serialize_tokens(
            rare_positions, keys[words.codes.values[positions]], events
        )

    def _events(self, words: Words, keys: np.ndarray) -> Events:
        order = np.argsort(keys)
        positions = self.keys.searchsorted(keys[order])
        is_shared = positions < len(self.keys)
        is_shared[is_shared] = self.keys[positions[is_shared]] == keys[order[is_shared]]
        symbols = np.empty(len(keys), np.int64)
        unmatched = order[~is_shared]
        symbols[order] = N_CLASSES + positions
        symbols[unmatched] = _assign_word_classes(
            words.distinct.take(unmatched), self.class_names
        )
        classes = self.classes.take(symbols)
        contexts = symbols.copy()

        grouped = unmatched[self.n_groups[classes[unmatched]] > 0]
        group_offsets = self.first_group + np.cumsum(self.n_groups) - self.n_groups
        contexts[grouped], class_ids = keys.view(np.int64)[grouped], classes[grouped]
        symbols[grouped] = (
            group_offsets[class_ids] + contexts[grouped] % self.n_groups[class_ids]
        )
        events = Events.of(words.each(contexts), words.each(classes).values)
        return events._replace(symbols=words.each(symbols).values)


class LanguageModel(NamedTuple):
    """A language model trained on ``n_tokens`` tokens with ``n_words`` distinct words.

    ``groups`` holds the per-group models if the vocabulary has rare-word groups.
    """

    n_tokens: int
    n_words: int
    vocabulary: Vocabulary
    maxent: Maxent
    groups: DataFrame | None = None


def fit_language_model(
    docs: DataFrame,
    hash_bits: int | None = None,
    mixing_steps: int = MIXING_STEPS,
    shard_tokens: int = SHARD_TOKENS,
    shared_words: int = MAX_SHARED_WORDS,
) -> LanguageModel:
    """Train a language model for one epoch over the documents, including duplicate rows.

    The shared weights occupy ``2 ** hash_bits`` rows of 128 bytes, sized by default from
    ``WEIGHTS_PER_WORD``. Words outside the ``shared_words`` most frequent get additional weights,
    stored in a DataFrame. If ``docs`` is empty, every word is unknown.
    """
    texts = select_id_and_text(docs)
    model = _init_model(texts, hash_bits, shared_words)
    n_shards = max(1, math.ceil(model.n_tokens / mixing_steps / shard_tokens))
    hashed_texts = _add_sharding_hashes(texts)
    step_outputs = []
    for step in range(mixing_steps):
        step_texts = hashed_texts.where(pmod("turn", lit(mixing_steps)) == step).drop(
            "turn"
        )
        step_outputs.append(_train_shards(step_texts, model, n_shards))
        _average_shard_weights(step_outputs[-1], model.maxent)
    if model.vocabulary.n_groups.any():
        model = model._replace(groups=_fit_group_models(step_outputs, model.vocabulary))
    release(*step_outputs)
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 scores for each row.

    ``n_known`` counts the tokens seen in training. ``score`` is the text's log probability under
    the model, treating all unknown words in a class or group as one word. ``base_score`` is a
    smoothed unigram baseline. Null or empty text consists of only the end token. Duplicate rows are
    each scored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.maxent)
    )
    smoothed_total = model.n_tokens + SMOOTHING * (model.n_words + 1)

    def score_batch(batch: pa.RecordBatch) -> dict:
        vocabulary, maxent = broadcast_model.value
        words = _tokenize(batch["text"])
        token_ids, (events, rare_tokens) = (
            words.codes,
            vocabulary.events_and_rare_tokens(words),
        )
        counts = vocabulary.counts[events.symbols]
        is_word = events.symbols < vocabulary.first_group
        base_scores = counts + SMOOTHING
        base_scores /= smoothed_total
        np.log10(base_scores, out=base_scores)
        base_scores *= is_word
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": token_ids.lengths,
            "n_known": token_ids.holding(is_word & (counts > 0)).sums(),
            "base_score": token_ids.holding(base_scores).sums(),
            "score": token_ids.holding(maxent.log10_probabilities(events)).sums(),
            "rare": rare_tokens,
        }

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = map_text_batches(
        select_id_and_text(docs),
        score_batch,
        f"{schema}, rare {rare_words.TOKENS_SCHEMA}",
    )
    if model.groups is None:
        return scored.drop("rare")
    return _add_rare_word_scores(scored, model.groups, smoothed_total)


def _add_rare_word_scores(
    scored: DataFrame, groups: DataFrame, smoothed_total: float
) -> DataFrame:
    """Score ``rare`` tokens within their groups and add the results to each document's totals."""
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    n_tokens = scored.agg(F.sum(size("rare.group"))).first()[0] or 0
    tokens = rare_words.score_tokens(
        scored.select("row", inline("rare")), n_tokens, groups
    )
    aggs = {
        "n_known": count_if(col("n") > 0),
        "base_score": F.sum(log10((col("n") + SMOOTHING) / smoothed_total)),
        "score": F.sum("score"),
    }
    rare_totals = tokens.groupBy("row").agg(
        *(agg.alias(f"rare_{name}") for name, agg in aggs.items())
    )
    total_cols = ((col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in aggs)
    return scored.join(rare_totals, "row", "left").select(
        "doc_id", "n_tokens", *total_cols
    )


def _fit_group_models(
    step_outputs: list[DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    shard_outputs = reduce(DataFrame.unionByName, step_outputs)
    group_tokens = shard_outputs.where(col("block") < 0).select("group", "tokens")
    n_tokens = int(vocabulary.counts[vocabulary.first_group :].sum())
    return rare_words.fit_group_models(
        group_tokens, n_tokens, SMOOTHING, WEIGHTS_PER_WORD
    )


def _init_model(
    texts: DataFrame, hash_bits: int | None, shared_words: int
) -> LanguageModel:
    """Build the vocabulary and return an untrained model initialized from unigram counts."""
    batch_counts = map_text_batches(
        texts.select("text"),
        _count_words,
        "word string, n long",
        _WORD_COUNT_BATCH_BYTES,
    )
    # Counts are already aggregated per batch, so map-side aggregation costs more than it saves.
    word_counts = materialize(
        batch_counts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"))
    )
    names, n_word_classes = _select_class_names(word_counts)

    def build_vocab_entries(batch: pa.RecordBatch) -> dict:
        word_bytes = Ragged.of_bytes(batch["text"])
        words = Words.of(word_bytes, np.ones(len(word_bytes.values), bool))
        return {
            "key": words.each(words.hashes().view(np.int64)).values,
            "class": words.each(_assign_word_classes(words.distinct, names)).values,
            "n": batch["n"],
        }

    vocab_df = word_counts.withColumnRenamed("word", "text")
    vocab_df = materialize(
        map_text_batches(vocab_df, build_vocab_entries, "key long, class short, n long")
    )
    n_words, rare_threshold = _get_vocab_size_and_rare_threshold(vocab_df, shared_words)
    is_rare = (col("n") <= rare_threshold) & (col("class") >= n_word_classes)
    n_groups, groups = _build_rare_word_groups(vocab_df.where(is_rare))
    frequent_words = vocab_df.where(~is_rare).toArrow()
    release(word_counts, vocab_df)

    keys = frequent_words["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    symbols = pa.concat_tables(
        t.select(["class", "n"]) for t in (frequent_words.take(order), groups)
    )
    counts = np.append(np.zeros(N_CLASSES, np.int64), symbols["n"].to_numpy())
    classes = np.append(
        np.arange(N_CLASSES, dtype=np.int16), symbols["class"].to_numpy()
    )
    vocabulary = Vocabulary(names, keys[order], counts, classes, n_groups)
    priors = counts + SMOOTHING
    priors[vocabulary.first_group :] += SMOOTHING * groups["n_words"].to_numpy()
    # Zero out unreachable unknown-word symbols. Unknown words never map to a single-word class or
    # an unnamed class, and in a class with groups they map to one of the groups.
    priors[:n_word_classes] = priors[len(names) : N_CLASSES - 1] = priors[
        np.flatnonzero(n_groups)
    ] = 0
    if hash_bits is None:
        n_weights = min(n_words, shared_words) * WEIGHTS_PER_WORD
        hash_bits = max(MIN_HASH_BITS, (n_weights // BRANCHING_FACTOR).bit_length())
    maxent = Maxent.untrained(priors, hash_bits, classes)
    return LanguageModel(int(counts.sum()), n_words, vocabulary, maxent)


def _get_vocab_size_and_rare_threshold(
    vocab_df: DataFrame, shared_words: int
) -> tuple[int, int]:
    """Return the vocabulary size and the lowest count exceeded by at most ``shared_words`` words."""
    n_words = rare_threshold = 0
    for count, n_words_with_count in sorted(
        vocab_df.groupBy("n").count().collect(), reverse=True
    ):
        n_words += n_words_with_count
        if n_words > shared_words:
            rare_threshold = max(rare_threshold, count)
    return n_words, rare_threshold


def _build_rare_word_groups(rare: DataFrame) -> tuple[np.ndarray, pa.Table]:
    """Hash-partition each class's rare words into groups.

    Returns the number of groups per class, and a table with each group's ``class``, token count
    ``n`` and ``n_words``, in symbol order.
    """
    group_counts = rare.groupBy("class").agg(
        ceil(F.sum("n") / GROUP_TOKENS).alias("size")
    )
    bucketed = rare.join(broadcast(group_counts), "class").withColumn(
        "place", pmod("key", "size")
    )
    group_stats = (
        bucketed.groupBy("class", "size", "place")
        .agg(F.sum("n"), F.count("*"))
        .toArrow()
    )
    classes, group_counts, bucket_ids, *stats = (
        column.to_numpy() for column in group_stats.columns
    )
    n_groups = np.zeros(N_CLASSES, np.int64)
    n_groups[classes] = group_counts
    totals = np.zeros((2, n_groups.sum()), np.int64)
    totals[:, (np.cumsum(n_groups) - n_groups)[classes] + bucket_ids] = stats
    classes = np.arange(N_CLASSES, dtype=np.int16).repeat(n_groups)
    return n_groups, pa.table({"class": classes, "n": totals[0], "n_words": totals[1]})


def _tokenize(texts: pa.Array) -> Words:
    # Arrow's default pool releases pages between batches; reacquiring them would dominate runtime.
    pool = pa.system_memory_pool()
    texts = pc.ascii_lower(texts, memory_pool=pool)
    texts = pc.binary_join_element_wise(texts, _END_TOKEN, " ", memory_pool=pool)
    texts = pc.ascii_ltrim_whitespace(texts, memory_pool=pool)
    texts = pc.ascii_split_whitespace(texts, memory_pool=pool)
    encoded = pc.dictionary_encode(texts.values, memory_pool=pool)
    offsets = texts.offsets.to_numpy().astype(np.int64)
    return Words(Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary)


def _count_words(batch: pa.RecordBatch) -> dict:
    words = _tokenize(batch["text"])
    return {"word": words.distinct, "n": np.bincount(words.codes.values)}


def _get_most_frequent(word_counts: DataFrame, limit: int) -> pa.Table:
    short_words = word_counts.where(octet_length("word") <= _MAX_WORD_BYTES)
    return (
        short_words.orderBy(desc("n"), "word").limit(limit).toArrow().combine_chunks()
    )


def _select_class_names(word_counts: DataFrame) -> tuple[pa.Array, int]:
    """Return the class names (top words, then top suffixes) and the number of single-word classes.

    The last class is the fallback for all other suffixes.
    """
    top_words = _get_most_frequent(word_counts, _OWN_CLASSES)
    other_words = word_counts.where(~col("word").isin(top_words["word"].to_pylist()))
    suffix = concat(lit(_SUFFIX_MARKER), right("word", lit(SUFFIX_LENGTH)))
    suffix_counts = other_words.groupBy(suffix.alias("word")).agg(F.sum("n").alias("n"))
    suffix_counts = _get_most_frequent(suffix_counts, N_CLASSES - _OWN_CLASSES - 1)
    return pa.concat_tables([top_words, suffix_counts])["word"].combine_chunks(), len(
        top_words
    )


def _assign_word_classes(words: pa.Array, names: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH)
    suffix_names = pc.binary_join_element_wise(_SUFFIX_MARKER, suffixes, "")
    class_ids = pc.coalesce(pc.index_in(words, names), pc.index_in(suffix_names, names))
    return class_ids.fill_null(N_CLASSES - 1).to_numpy().astype(np.int16)


def _add_sharding_hashes(texts: DataFrame) -> DataFrame:
    """Return ``text`` with two hashes: ``turn`` selects its mixing step and ``draw`` its shard."""
    hashed_cols = (
        "text",
        F.hash("doc_id").alias("turn"),
        xxhash64(*texts.columns).alias("draw"),
    )
    id_counts = texts.groupBy(col("doc_id").alias("shared_id")).count()
    skewed_ids = broadcast_if_small(id_counts.where(col("count") > _MAX_REPEATS))
    if skewed_ids.isEmpty():
        return texts.select(*hashed_cols)
    is_skewed = col("doc_id").eqNullSafe(col("shared_id"))
    salted = texts.join(skewed_ids, is_skewed, "left_semi").select(
        "text", row_salt().alias("draw")
    )
    salted_texts = materialize(salted).withColumn("turn", F.hash("draw"))
    return (
        texts.join(skewed_ids, is_skewed, "left_anti")
        .select(*hashed_cols)
        .unionByName(salted_texts)
    )


def _train_shards(
    hashed_texts: DataFrame, model: LanguageModel, n_shards: int
) -> DataFrame:
    """Train a model copy on each shard and materialize the weight deltas, summed per block.

    The result follows ``_SHARD_OUTPUT_SCHEMA``. Rare-word tokens are collected in the same pass to
    avoid reading the text again.
    """
    broadcast_model = hashed_texts.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.maxent)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        vocabulary, global_model = broadcast_model.value
        local_model, rare_tokens = global_model.copy(), []
        sorted_texts = shard.sort_by("draw")["text"].combine_chunks()
        for batch_slice in slice_by_bytes(sorted_texts):
            events, tokens = vocabulary.events_and_rare_tokens(
                _tokenize(sorted_texts[batch_slice])
            )
            local_model.learn(events)
            rare_tokens.append(tokens)
        blocks = []
        for (old, n_old), (new, n_new) in zip(
            _get_weight_blocks(global_model), _get_weight_blocks(local_model)
        ):
            update_counts = (n_new - n_old).astype(np.float32)[:, None]
            blocks.append(
                np.hstack([(new - old) * update_counts, update_counts]).tobytes()
            )
        block_offset = shard["shard"][0].as_py() * _N_WEIGHT_BLOCKS
        block_sums = pa.table(
            {"block": block_offset + np.arange(_N_WEIGHT_BLOCKS), "sums": blocks}
        )
        group_tokens = concat_tokens_by_group(rare_tokens)
        group_tokens = group_tokens.append_column(
            "block", pa.repeat(-1 - block_offset, len(group_tokens))
        )
        return pa.concat_tables([block_sums, group_tokens], promote_options="default")

    sharded_texts = hashed_texts.withColumn(
        "shard", pmod("draw", lit(n_shards)).cast("int")
    )
    n_tasks = settings.get_parallelism(hashed_texts.sparkSession)
    block = col("block")
    shards = sharded_texts.repartitionById(min(n_shards, n_tasks), "shard").groupBy(
        "shard"
    )
    shard_outputs = shards.applyInArrow(train_shard, _SHARD_OUTPUT_SCHEMA)
    n_partials = n_shards
    while n_partials > 1:
        n_partials = math.ceil(n_partials / _FAN_IN)
        reduce_key = when(block < 0, block).otherwise(
            block % (n_partials * _N_WEIGHT_BLOCKS)
        )
        by_block = shard_outputs.withColumn("block", reduce_key).groupBy("block")
        shard_outputs = by_block.applyInArrow(_sum_blocks, _SHARD_OUTPUT_SCHEMA)
    shard_outputs = materialize(shard_outputs)
    broadcast_model.destroy()
    return shard_outputs


def _average_shard_weights(shard_outputs: DataFrame, maxent: Maxent) -> None:
    """Update ``maxent`` in place with each row's mean across shards, weighted by update count."""
    blocks = shard_outputs.where(col("block") >= 0).select("block", "sums").toArrow()
    weight_blocks = _get_weight_blocks(maxent)
    for block, sums in zip(blocks["block"].to_pylist(), blocks["sums"]):
        sums = np.frombuffer(sums.as_buffer(), np.float32).reshape(
            -1, BRANCHING_FACTOR + 1
        )
        weights, update_counts = weight_blocks[block]
        weights += sums[:, :BRANCHING_FACTOR] / np.maximum(
            sums[:, BRANCHING_FACTOR:], 1
        )
        update_counts += sums[:, BRANCHING_FACTOR]


def _get_weight_blocks(maxent: Maxent) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return views of the weights and their update counts for each block."""
    splits = (
        np.array_split(array, _N_WEIGHT_BLOCKS)
        for array in (maxent.weights, maxent.updates)
    )
    return list(zip(*splits))


def _sum_blocks(blocks: pa.Table) -> pa.Table:
    if blocks["block"][0].as_py() < 0:
        return blocks
    sums = Ragged.of_bytes(blocks["sums"].combine_chunks()).values.view(np.float32)
    total = (
        sums.reshape(len(blocks), -1).sum(axis=0, dtype=np.float64).astype(np.float32)
    )
    return blocks[:1].set_column(
        blocks.column_names.index("sums"), "sums", [[total.tobytes()]]
    )
