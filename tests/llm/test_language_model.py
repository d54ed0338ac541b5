import pickle
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, udf

from reelkin.llm import language_model, maxent
from reelkin.llm.batches import Ragged, splitmix64
from reelkin.llm.documents import select_id_and_text
from reelkin.llm.jobs import language_model_report
from reelkin.llm.language_model import fit_language_model, score_documents
from reelkin.llm.maxent import N_CLASSES, BRANCHING_FACTOR, Events, Maxent
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_rows


def events(sequences):
    sequences = np.asarray(sequences)
    return Events.of(
        Ragged.of_lengths(
            sequences.ravel(), np.full(len(sequences), sequences.shape[1])
        )
    )


def test_trained_model_uses_skip_gram_context_and_probabilities_sum_to_one():
    rng = np.random.default_rng(4)
    first = rng.integers(0, 8, 5_000)
    middle = rng.integers(100, 1_000, 5_000)
    model = Maxent.untrained(rng.random(N_CLASSES) + 0.5, hash_bits=14)
    model.learn(events(np.column_stack([first, middle, first + 40])))
    all_continuations = events([[3, 1_010, symbol] for symbol in range(N_CLASSES)])
    probabilities = 10 ** model.log10_probabilities(all_continuations)[2::3]
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert probabilities.argmax() == 43


@pytest.mark.parametrize(
    "hash_bits", [3, 14], ids=["all rows shared", "few rows shared"]
)
def test_scores_and_gradient_step_match_per_token_softmax(hash_bits):
    rng = np.random.default_rng(6)
    batch = events(rng.zipf(1.3, (10, 50)) % N_CLASSES)
    model = Maxent.untrained(rng.random(N_CLASSES) + 0.5, hash_bits)
    model.weights[:] = rng.normal(0, 3, model.weights.shape)
    model.updates[:] = rng.integers(0, 500, len(model.updates))

    scores = np.zeros(len(batch.symbols))
    gradient = np.zeros(model.weights.shape)
    update_counts = np.zeros(len(gradient))
    for i, symbol in enumerate(batch.symbols.tolist()):
        for node, target in (
            (0, symbol // BRANCHING_FACTOR),
            (symbol // BRANCHING_FACTOR + 1, symbol % BRANCHING_FACTOR),
        ):
            rows = [
                (feature + node) % len(update_counts)
                for feature in batch.features[:, i].tolist()
            ]
            logits = (
                model.weights[rows]
                .sum(axis=0)
                .clip(-maxent.MAX_EFFECT, maxent.MAX_EFFECT)
            )
            exp_logits = np.exp(logits + model.biases[node], dtype=float)
            scores[i] += np.log10(exp_logits[target] / exp_logits.sum())
            for row in rows:
                gradient[row] += (
                    exp_logits / exp_logits.sum() - np.eye(BRANCHING_FACTOR)[target]
                )
                update_counts[row] += 1
    np.testing.assert_allclose(model.log10_probabilities(batch), scores, atol=1e-4)

    trained = model.copy()
    trained.learn(batch)
    inverse_lr = np.sqrt(model.updates + maxent.DAMPING) / maxent.LEARNING_RATE
    expected = (
        model.weights
        - gradient / (inverse_lr + update_counts / maxent.MAX_UPDATE)[:, None]
    )
    np.testing.assert_allclose(trained.weights, expected, atol=1e-4)
    np.testing.assert_array_equal(trained.updates, model.updates + update_counts)


@pytest.mark.parametrize(
    "n_tokens", [0, 1, 2 * maxent.BATCH_TOKENS, 2 * maxent.BATCH_TOKENS + 1]
)
def test_training_in_one_call_matches_sequential_minibatches(n_tokens):
    rng, n_symbols = np.random.default_rng(3), 5_000
    masses = rng.zipf(2, n_symbols) + 0.5
    classes = rng.zipf(1.5, n_symbols) % N_CLASSES
    tokens = events(rng.zipf(1.2, (1, n_tokens)) % n_symbols)
    single_call_model, sequential_model = (
        Maxent.untrained(masses, 14, classes) for _ in range(2)
    )
    single_call_model.learn(tokens)
    order = np.random.default_rng(0).permutation(n_tokens)
    for batch in np.split(order, [maxent.BATCH_TOKENS, 2 * maxent.BATCH_TOKENS]):
        sequential_model.learn(Events(tokens.symbols[batch], tokens.features[:, batch]))
    np.testing.assert_allclose(
        single_call_model.weights, sequential_model.weights, atol=1e-4
    )
    np.testing.assert_array_equal(single_call_model.updates, sequential_model.updates)


@pytest.mark.parametrize("hash_bits", [3, 22, 23, 32])
def test_each_shared_row_occurrence_is_assigned_to_one_round_for_any_table_size(
    hash_bits,
):
    rng = np.random.default_rng(7)
    rows = rng.integers(0, 1 << hash_bits, 500, np.uint32)[
        rng.zipf(1.2, (5, 200)) % 500
    ]
    uses = maxent._Uses.of(rows, 1 << hash_bits)
    distinct_rows, counts = np.unique(rows, return_counts=True)
    shared_counts = dict(zip(distinct_rows[counts > 1], counts[counts > 1]))
    assert dict(zip(uses.shared, uses.n_uses)) == shared_counts
    assert sorted(uses.places) == [
        i for i, row in enumerate(rows.flat) if row in shared_counts
    ]
    for round_indices in np.split(uses.places, uses.turns):
        np.testing.assert_array_equal(
            rows.take(round_indices), uses.shared[: len(round_indices)]
        )


def test_scores_stay_finite_after_training_on_long_runs_of_one_symbol():
    model = Maxent.untrained(np.ones(N_CLASSES), hash_bits=10)
    for symbol in (5, 900, 5):
        model.learn(events([[symbol] * 20_000]))
    scores = model.log10_probabilities(events([[5, 5, 5, 5, 900, 900, 900, 900, 7]]))
    assert np.isfinite(scores).all() and scores.max() <= 0 and scores.min() > -30


def test_context_hashing_is_exact_with_low_memory_overhead():
    sequences = np.random.default_rng(2).integers(-(2**62), 2**62, (60_000, 7))
    tracemalloc.start()
    features = events(sequences).features
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * features.nbytes

    padded = np.pad(sequences, ((0, 0), (3, 0)), constant_values=-1).astype(np.uint64)
    for context_index, (_, offsets) in enumerate(maxent.CONTEXTS):
        context_hash = splitmix64(np.array([context_index]))
        for offset in offsets:
            context_hash = splitmix64(
                context_hash + padded[:, 3 - offset : -offset].ravel()
            )
        np.testing.assert_array_equal(features[context_index], context_hash >> 32)


def test_unpickled_model_is_cache_line_aligned():
    model = Maxent.untrained(np.ones(N_CLASSES), hash_bits=10)
    model.learn(events([[1, 2, 3]] * 50))
    for unpickled in [pickle.loads(pickle.dumps(model)) for _ in range(8)]:
        assert (
            unpickled.weights.ctypes.data % 128
            == unpickled.biases.ctypes.data % 128
            == 0
        )
        np.testing.assert_equal(tuple(unpickled), tuple(model))


def test_tokenizer_splits_only_on_ascii_whitespace():
    texts = ["", " ", "\t a\n\n B ", "x".join(map(chr, range(300)))]
    words = language_model._tokenize(pa.array(texts))
    actual = words.codes.as_lists(words.distinct.take(words.codes.values)).to_pylist()
    assert actual == [
        [*brute_force.tokenize(text), language_model._END_TOKEN] for text in texts
    ]


def test_model_depends_on_word_order_but_not_on_partitioning(spark, monkeypatch):
    rng = random.Random(5)
    phrases = ["red fox runs", "old owl sleeps", "big bear eats", "wet frog jumps"]
    docs = documents(
        spark, [(n, " ".join(rng.choices(phrases, k=30))) for n in range(200)]
    )
    eval_rows = [(1, "red fox runs old owl sleeps"), (2, "fox red old runs sleeps owl")]
    models = [fit_language_model(docs, 10, shard_tokens=2_000)]
    monkeypatch.setattr(language_model, "_FAN_IN", 3)
    models.append(fit_language_model(docs.repartition(3), 10, shard_tokens=2_000))
    ordered, shuffled = sorted(
        score_documents(documents(spark, eval_rows), models[0]).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > max(ordered.base_score, shuffled.score) + 3
    np.testing.assert_allclose(*(model.maxent.weights for model in models), atol=1e-4)


def test_rare_words_with_same_suffix_are_distinguished_as_context_and_target(spark):
    common_text = " ".join(f"word{n}" for n in range(N_CLASSES))
    texts = [common_text] * 60 + [
        "baking bread",
        "flying kites",
        "keep rowing",
        "stop mowing",
    ] * 50
    model = fit_language_model(documents(spark, list(enumerate(texts))))
    eval_rows = list(
        enumerate(["baking bread", "flying bread", "keep rowing", "keep mowing"])
    )
    rows = sorted(score_documents(documents(spark, eval_rows), model).collect())
    for seen, swapped in (rows[:2], rows[2:]):
        assert seen.base_score == pytest.approx(swapped.base_score)
        assert seen.score > swapped.score + 0.5


def test_probabilities_sum_to_one_with_many_more_symbols_than_classes():
    rng, n_symbols = np.random.default_rng(8), 20_000
    masses = rng.zipf(2, n_symbols) + 0.5
    classes = rng.zipf(1.5, n_symbols) % N_CLASSES
    model = Maxent.untrained(masses, 12, classes)
    all_continuations = events([[3, symbol] for symbol in range(n_symbols)])
    untrained_probs = 10 ** model.log10_probabilities(all_continuations)[1::2]
    np.testing.assert_allclose(untrained_probs, masses / masses.sum(), rtol=1e-4)
    model.learn(events([[3, 19_999]] * 5_000))
    trained_probs = 10 ** model.log10_probabilities(all_continuations)[1::2]
    assert (
        trained_probs.sum() == pytest.approx(1, abs=1e-4)
        and trained_probs.argmax() == 19_999
    )


def test_weight_table_scales_with_vocabulary_size(spark):
    docs = spark.range(600_000).selectExpr("id AS doc_id", "concat('word', id) AS text")
    model = fit_language_model(docs)
    assert len(model.vocabulary.keys) == 600_001
    assert model.maxent.weights.size >= language_model.WEIGHTS_PER_WORD * 600_001


def test_words_outside_shared_vocabulary_are_counted_and_distinguished(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    common_text = " ".join(f"word{n}" for n in range(N_CLASSES))
    texts = [common_text] * 60 + [
        "baking bread",
        "flying kites",
        "keep rowing",
        "stop mowing",
    ] * 50
    model = fit_language_model(
        documents(spark, list(enumerate(texts))), shared_words=600
    )
    assert len(model.vocabulary.keys) <= 600 < model.n_words == N_CLASSES + 9

    bigram_rows = list(
        enumerate(["baking bread", "flying bread", "keep rowing", "keep mowing"])
    )
    eval_rows = bigram_rows + [(None, "keep sowing"), (9, common_text), (9, None)] * 2
    actual = to_sorted_rows(score_documents(documents(spark, eval_rows), model))
    expected = zip(
        eval_rows,
        brute_force.compute_unigram_scores([text for _, text in eval_rows], texts),
    )
    assert_same_rows(
        [row[:-1] for row in actual],
        [(doc_id, *scores) for (doc_id, _), scores in expected],
    )
    score_by_id = {row[0]: row[-1] for row in actual}
    assert (
        score_by_id[0] > score_by_id[1] + 0.5 and score_by_id[2] > score_by_id[3] + 0.5
    )


def test_input_is_scanned_once_for_counting_and_once_for_training_with_grouped_words(
    spark,
):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_text(doc_id):
        read_count.add(1)
        return " ".join(f"word{doc_id * 10 + n}" for n in range(20))

    docs = spark.range(100).select(
        col("id").alias("doc_id"), make_text("id").alias("text")
    )
    assert fit_language_model(docs, 10, shared_words=600).groups.count() > 0
    assert read_count.value == 2 * 100


def test_word_groups_are_independent_of_shard_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_OWN_CLASSES", 4)
    monkeypatch.setattr(language_model, "_FAN_IN", 3)
    texts = [f"we keep {n % 7}ing and {n % 5}ed" for n in range(12)] + [
        "we keep on"
    ] * 100
    docs = documents(spark, list(enumerate(texts)))
    single_shard_model = fit_language_model(docs, 10, mixing_steps=1, shared_words=4)
    multi_shard_model = fit_language_model(docs, 10, shard_tokens=25, shared_words=4)
    assert (
        sorted(single_shard_model.groups.collect())
        == sorted(multi_shard_model.groups.collect())
        != []
    )


def test_probabilities_sum_to_one_over_shared_and_grouped_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_TOKENS", 1)
    monkeypatch.setattr(language_model, "_OWN_CLASSES", 4)
    known_words = [f"{n}ing" for n in range(20)]
    texts = [" ".join(known_words[:n]) for n in (2, 4, 6, 20)]
    model = fit_language_model(
        documents(spark, list(enumerate(texts))), 10, shared_words=8
    )
    assert model.groups.count() < model.vocabulary.n_groups.sum()

    def to_events(words):
        return model.vocabulary.events(language_model._tokenize(pa.array(words)))

    oov_words = ["other", *(f"new{n}ing" for n in range(500))]
    words = known_words + list(
        dict(zip(to_events(oov_words).symbols[::2], oov_words)).values()
    )
    rows = sorted(
        score_documents(documents(spark, list(enumerate(words))), model).collect()
    )
    end_token_scores = model.maxent.log10_probabilities(to_events(words))[1::2]
    empty_text_score = model.maxent.log10_probabilities(to_events([""]))
    first_token_scores = np.append(
        [row.score for row in rows] - end_token_scores, empty_text_score
    )
    assert (10**first_token_scores).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("n_training", [0, 12])
def test_scores_every_edge_case_row(spark, odd_docs, tight_limits, n_training):
    ids, texts = zip(*make_edge_case_rows())
    model = fit_language_model(
        documents(spark, make_edge_case_rows()[:n_training]), hash_bits=12
    )
    actual = to_sorted_rows(score_documents(odd_docs, model))
    expected = zip(ids, brute_force.compute_unigram_scores(texts, texts[:n_training]))
    assert_same_rows(
        [row[:-1] for row in actual], [(doc_id, *scores) for doc_id, scores in expected]
    )
    assert all(-np.inf < row[-1] <= 0 for row in actual)


def test_heavily_duplicated_rows_are_spread_across_shards_and_all_trained_on(spark):
    rows = [(n, f"word{n} alone") for n in range(400)] + [
        (7, "said again"),
        (None, "no id"),
    ] * 400
    docs = documents(spark, rows)
    hashed_docs = language_model._add_sharding_hashes(select_id_and_text(docs))
    shards = hashed_docs.selectExpr("pmod(turn, 2) AS step", "pmod(draw, 6) AS shard")
    assert (
        max(size for *_, size in shards.groupBy("step", "shard").count().collect())
        < 150
    )
    model = fit_language_model(docs, hash_bits=10, shard_tokens=300)
    assert model.maxent.updates.sum() == 3 * len(rows) * 2 * len(maxent.CONTEXTS)


def test_empty_input_returns_no_scores(no_docs):
    assert score_documents(no_docs, fit_language_model(no_docs)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir, medium_texts
):
    report = language_model_report(spark, medium_dir).collect()
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in medium_texts
    }
    training_texts = [
        text for doc_id, text in medium_texts.items() if not is_held_out[doc_id]
    ]
    total_tokens = sum(len(brute_force.tokenize(text)) + 1 for text in training_texts)
    scores = zip(
        medium_texts,
        brute_force.compute_unigram_scores(medium_texts.values(), training_texts),
    )
    expected = [
        (doc_id, is_held_out[doc_id], n_tokens, n_known, total_tokens, score)
        for doc_id, (n_tokens, n_known, score) in scores
    ]
    assert_same_rows([row[:-1] for row in report], expected)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in report if row.held_out
    ]
    assert np.median(gains) > 0.1
