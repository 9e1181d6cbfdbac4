"""Test the window network's numerics and the scores of a model trained on a synthetic grammar."""

import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from receiptflow.llm import lm_scoring, window_network
from receiptflow.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from receiptflow.llm.window_network import Shape, WindowNetwork
from receiptflow.llm.words import WordSplitter
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents_df

SHAPE = Shape(reach=2, embedding=8, hidden=16, classes=5, growth=2)
DEEP_SHAPE = Shape(reach=2, embedding=3, hidden=4, classes=90, growth=1)
TRAINING = TrainingConfig(passes=2, mask_share=0.9, batch_size=32)


def pairs(seed, count=40):
    """Generate word pairs (a0 b0, a1 b1, ...) where a word is predictable only from its pair."""
    rng = random.Random(seed)
    return " ".join(f"a{n} b{n}" for n in rng.choices(range(8), k=count))


def hashes(texts):
    return WordSplitter(symbols=True)(texts).hashes.view(np.int64).tolist()


def reference_token_scores(model, text, corpus=()):
    """Compute reference per-token log probabilities, recounting rare tokens from ``corpus``."""
    vocab = model.tokens.tolist()
    num_buckets = len(model.shared_counts)
    vocab_index = {token: index for index, token in enumerate(vocab)}
    rare = [token for token in hashes(corpus) if token not in vocab_index]
    rare_counts = Counter(rare)
    bucket_counts = Counter(token % num_buckets for token in rare)
    tokens = hashes([text])
    ids = [
        model.ids[vocab_index.get(token, len(vocab) + token % num_buckets)]
        for token in tokens
    ]
    conditional_probs = [
        (
            1
            if token in vocab_index
            else rare_counts.get(token, 0.5)
            / (bucket_counts[token % num_buckets] + 0.5)
        )
        for token in tokens
    ]
    padding = [model.shape.vocabulary] * 2
    padded = padding + ids + padding
    contexts = [
        padded[pos : pos + 2] + padded[pos + 3 : pos + 5] for pos in range(len(ids))
    ]
    network, ids = WindowNetwork(model.shape, model.weights), np.array(ids, int)
    return network.log_probabilities(
        np.array(contexts, int).reshape(-1, 4), ids
    ) + np.log(conditional_probs)


@pytest.fixture
def network():
    return WindowNetwork(
        SHAPE, np.random.default_rng(0).normal(0, 0.5, SHAPE.parameters)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        make_documents_df(spark, map(pairs, range(300))), SHAPE, TRAINING
    )


def test_token_probabilities_sum_to_one(network):
    contexts = np.tile([3, 0, 7, SHAPE.vocabulary], (SHAPE.vocabulary, 1))
    scores = network.log_probabilities(contexts, np.arange(SHAPE.vocabulary))
    assert np.exp(scores).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    *context_columns, targets = np.random.default_rng(1).integers(
        0, SHAPE.vocabulary, (5, 30)
    )
    contexts = np.stack(context_columns, axis=1)

    def loss(weights):
        return (
            -WindowNetwork(SHAPE, weights).log_probabilities(contexts, targets).mean()
        )

    deltas = np.eye(SHAPE.parameters) * 1e-6
    numerical_gradient = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert network.gradient(contexts, targets) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_predicts_held_out_words_from_left_and_right_context(model):
    probs = np.exp(reference_token_scores(model, pairs("held out", 200)))
    right_context_probs = probs[0::2]
    left_context_probs = probs[1::2]
    assert right_context_probs.mean() > 0.9 and left_context_probs.mean() > 0.9


def test_shuffled_and_unknown_words_have_higher_perplexity(spark, model):
    text = pairs("held out")
    shuffled = " ".join(random.Random(1).sample(text.split(), 80))
    docs_df = make_documents_df(spark, [text, shuffled, "zz"])
    rows = sorted(score_documents(docs_df, model).collect())
    assert rows[0].pseudo_perplexity < 1.2
    assert min(row.pseudo_perplexity for row in rows[1:]) > 16


def test_scores_all_tokens_of_each_edge_case_document_independently(odd_docs):
    model = train_masked_model(odd_docs, SHAPE, TrainingConfig(passes=1))
    corpus = [row[1] or "" for row in EDGE_CASE_DOCUMENTS]
    expected = [
        (row[0], reference_token_scores(model, row[1] or "", corpus))
        for row in EDGE_CASE_DOCUMENTS
    ]
    actual = score_documents(odd_docs, model).collect()

    assert model.rare_counts.count() > 0
    assert [row[:2] for row in actual] == [
        (doc_id, len(scores)) for doc_id, scores in expected
    ]
    log_likelihoods = [row.pseudo_log_likelihood for row in actual]
    assert log_likelihoods == pytest.approx(
        [scores.sum() for _, scores in expected], rel=1e-5
    )
    assert all((row.pseudo_perplexity is None) == (row.n_tokens == 0) for row in actual)


def test_training_is_reproducible_and_handles_empty_input(spark, model, no_docs):
    docs_df = make_documents_df(spark, map(pairs, range(300)))
    assert train_masked_model(docs_df, SHAPE, TRAINING).weights == pytest.approx(
        model.weights
    )
    untrained_model = train_masked_model(no_docs, SHAPE)
    actual_df = score_documents(make_documents_df(spark, ["a b"]), untrained_model)
    assert_same_rows(actual_df.select("doc_id", "n_tokens"), [(0, 2)])


def test_frequent_tokens_get_unique_ids(spark):
    text = " ".join(f"w{n}" for n in range(9000))
    model = train_masked_model(
        make_documents_df(spark, [text] * 20), training=TrainingConfig(passes=0)
    )
    assert sorted(model.tokens) == sorted(hashes([text]))
    assert len(set(model.ids)) == len(model.ids) <= model.shape.vocabulary


def test_rare_tokens_split_shared_id_probability_by_frequency(spark):
    docs_df = make_documents_df(spark, ["often " * 30 + "seldom " * 6 + "once"])
    model = train_masked_model(docs_df, SHAPE, TrainingConfig(shared_ids=1))
    rows = score_documents(
        make_documents_df(spark, ["seldom", "once", "never"]), model
    ).collect()
    probs = np.exp([row.pseudo_log_likelihood for row in rows])
    assert probs / probs[1] == pytest.approx([6, 1, 0.5], rel=1e-4)


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(passes=1), TrainingConfig(passes=3)]
)
def test_each_position_is_masked_once_regardless_of_input_order(model, training):
    texts = [pairs(count, count) for count in range(30)]
    target_counts = Counter()

    def record_targets(network, contexts, targets):
        target_counts.update(targets.tolist())
        return np.zeros_like(network.weights)

    with (
        patch.object(WindowNetwork, "gradient", record_targets),
        patch.object(lm_scoring, "TaskContext") as task_context,
    ):
        task_context.get().partitionId.return_value = 0
        for pass_index in range(training.passes):
            batch = pa.record_batch(
                {"text": random.Random(pass_index).sample(texts, len(texts))}
            )
            list(lm_scoring._train_replica(model, training, pass_index, [batch]))
    assert sorted(target_counts.values()) == sorted(Counter(hashes(texts)).values())


def random_examples(shape, count):
    ids = (np.random.default_rng(2).random((count, 5)) ** 2 * shape.vocabulary).astype(
        int
    )
    return ids[:, :4], ids[:, 4]


def make_deep_network(std=0.5, kind=np.float64):
    weights = np.random.default_rng(3).normal(0, std, DEEP_SHAPE.parameters)
    return WindowNetwork(DEEP_SHAPE, weights.astype(kind))


@pytest.mark.parametrize("spread", [0.5, 60])
def test_large_vocabulary_probabilities_sum_to_one(spread):
    contexts = np.tile([3, 0, 7000, DEEP_SHAPE.vocabulary], (DEEP_SHAPE.vocabulary, 1))
    scores = make_deep_network(spread, np.float32).log_probabilities(
        contexts, np.arange(len(contexts))
    )
    assert np.isfinite(scores).all() and np.exp(scores).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_large_vocabulary_network_initializes_to_unigram_distribution():
    counts = np.random.default_rng(4).integers(1, 1000, DEEP_SHAPE.vocabulary)
    contexts, targets = random_examples(DEEP_SHAPE, 9000)
    scores = WindowNetwork.from_counts(DEEP_SHAPE, counts, 0).log_probabilities(
        contexts, targets
    )
    assert scores == pytest.approx(np.log(counts[targets] / counts.sum()), abs=1e-3)


def test_large_vocabulary_gradient_matches_finite_differences():
    network = make_deep_network()
    examples = random_examples(DEEP_SHAPE, 9000)
    gradient = network.gradient(*examples)

    def loss(weights):
        return -WindowNetwork(DEEP_SHAPE, weights).log_probabilities(*examples).mean()

    for delta in np.random.default_rng(5).normal(0, 1e-7, (10, DEEP_SHAPE.parameters)):
        central_difference = (
            loss(network.weights + delta) - loss(network.weights - delta)
        ) / 2
        assert gradient @ delta == pytest.approx(central_difference, abs=1e-13)


def test_sparse_adagrad_step_matches_dense_update():
    network = make_deep_network()
    examples = random_examples(DEEP_SHAPE, 300)
    accumulator = WindowNetwork(DEEP_SHAPE, network.weights**2 + 1e-6)
    gradient = network.gradient(*examples)
    expected_accumulator = accumulator.weights + gradient**2
    expected_weights = network.weights - TRAINING.learning_rate * gradient / np.sqrt(
        expected_accumulator
    )
    lm_scoring._adagrad_step(network, accumulator, TRAINING, *examples)
    np.testing.assert_allclose(network.weights, expected_weights, rtol=1e-9)
    np.testing.assert_allclose(accumulator.weights, expected_accumulator, rtol=1e-9)


def test_per_token_cost_grows_slowly_with_vocabulary_size():
    def count_exp_evaluations(vocab_size):
        shape = SHAPE.holding(vocab_size)
        with patch.object(np, "exp", wraps=np.exp) as exp:
            WindowNetwork(shape).log_probabilities(*random_examples(shape, 2000))
        return sum(call.args[0].size for call in exp.call_args_list)

    assert count_exp_evaluations(1_000_000) < 1.5 * count_exp_evaluations(10_000)


def test_training_peak_memory_stays_near_weights_plus_optimizer_state(model):
    shape = Shape().holding(500_000)
    weights = WindowNetwork(shape).weights
    large_model = replace(model.for_tasks(), shape=shape, weights=weights)
    with patch.object(lm_scoring, "TaskContext") as task_context:
        task_context.get().partitionId.return_value = 0
        batches = lm_scoring._train_replica(
            large_model, TRAINING, 0, [pa.record_batch({"text": [pairs(0)]})]
        )
        tracemalloc.start()
        try:
            next(batches)
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    assert peak < 2.5 * weights.nbytes


def test_adagrad_step_does_not_copy_accumulator_rows():
    shape = Shape().holding(200_000)
    network = WindowNetwork(shape)
    examples = random_examples(shape, 100_000)
    accumulator = WindowNetwork(shape, network.weights + 1e-6)
    active_row_bytes = network.part(network.rows_for(*examples)).weights.nbytes
    tracemalloc.start()
    try:
        lm_scoring._adagrad_step(network, accumulator, TRAINING, *examples)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * active_row_bytes


@pytest.mark.parametrize("rows, terms", [(37, 10**6), (5000, 1)])
def test_scores_and_gradient_are_independent_of_chunk_size(monkeypatch, rows, terms):
    network = make_deep_network()
    examples = random_examples(DEEP_SHAPE, 4000)
    scores = network.log_probabilities(*examples)
    gradient = network.gradient(*examples)
    monkeypatch.setattr(window_network, "_ROWS_AT_ONCE", rows)
    monkeypatch.setattr(window_network, "_TERMS_AT_ONCE", terms)
    np.testing.assert_allclose(network.log_probabilities(*examples), scores, rtol=1e-12)
    np.testing.assert_allclose(network.gradient(*examples), gradient, atol=1e-14)


@pytest.mark.parametrize("shift", [-110, -100, -92, -90, -88, 80, 83, 85, 90])
def test_scores_are_stable_for_extreme_float32_logits(shift):
    network = make_deep_network(kind=np.float32)
    examples = random_examples(DEEP_SHAPE, 2000)
    scores = network.log_probabilities(*examples)
    network.outputs[: DEEP_SHAPE.groups, -1] += shift
    np.testing.assert_allclose(network.log_probabilities(*examples), scores, atol=1e-4)


def test_vocabulary_lookup_handles_bucket_collisions(model):
    rng = np.random.default_rng(6)
    tokens = np.unique([0, 1, 2, -2, *rng.integers(-(2**63), 2**63, 100_000)])
    ids = rng.permutation(len(tokens) + len(model.shared_counts))
    vocabulary = lm_scoring._Vocabulary(replace(model, tokens=tokens, ids=ids))
    assert vocabulary.ids(tokens).tolist() == ids[: len(tokens)].tolist()
    unknown_tokens = np.array([-1, 3, *rng.integers(-(2**63), 2**63, 1000)])
    assert set(vocabulary.ids(unknown_tokens)) == {-1}
