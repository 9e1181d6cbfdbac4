"""Score documents by masked pseudo-log-likelihood under a model trained on the same corpus.

Each token is predicted from its left and right context, and the conditional log-probabilities are
summed. See Salazar et al., "Masked Language Model Scoring" (2020). Training uses parameter mixing:
in each epoch, every task trains a replica on its partition, and Spark averages the replicas.

Frequent tokens get dedicated ids, so the network grows with the corpus. Rare tokens are hashed to
shared ids and split each id's probability in proportion to their counts. Only the vocabulary and
the weights are collected or broadcast; rare token counts are looked up with a join.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptflow.llm.chunks import Batches, iter_chunks
from receiptflow.llm.token_blocks import (
    TokenBlock,
    TokenizedCorpus,
    blocks,
    select_texts_with_row_id,
    tokenized,
)
from receiptflow.llm.window_network import Shape, WindowNetwork
from receiptflow.workspace import materialize

# Pseudocount for tokens not seen in training. Each shared id reserves this amount.
UNSEEN_COUNT = 0.5
_NUM_WEIGHT_SHARDS = 256
_COUNTS_ADDED_AT_ONCE = 2**21
_TOKENS_PER_BATCH = 2**18
_BUCKET_BITS = 16
# Gives a low-discrepancy sequence with no period that could align with patterns in a text.
_GOLDEN_RATIO = (1 + 5**0.5) / 2


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the masked language model.

    Each token is masked in one of the ``passes``, and with probability ``mask_share`` in the rest.
    Tokens seen fewer than ``min_count`` times are hashed to ``shared_ids`` ids. Each step searches
    all ids for its rows, so ``batch_size`` is raised to at least an eighth of the vocabulary size.
    """

    passes: int = 2
    mask_share: float = 0.0
    batch_size: int = 4096
    learning_rate: float = 0.1
    seed: int = 0
    min_count: int = 20
    shared_ids: int = 256


@dataclass(frozen=True)
class MaskedModel:
    """The vocabulary and weights of a masked language model.

    ``ids`` holds the id of each hash in ``tokens``, followed by the shared ids. ``rare_counts``
    holds the ``count`` of each rare ``token``. ``shared_counts`` holds the total of those counts
    per shared id, plus the pseudocount for unseen tokens.
    """

    shape: Shape
    tokens: np.ndarray
    ids: np.ndarray
    shared_counts: np.ndarray
    weights: np.ndarray
    rare_counts: DataFrame | None

    def for_tasks(self) -> "MaskedModel":
        return replace(self, rare_counts=None)


def train_masked_model(
    docs: DataFrame | TokenizedCorpus,
    shape: Shape = Shape(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Build the vocabulary, expand ``shape`` to fit it, and train on every document.

    Tokens are case-folded words and runs of punctuation. Duplicate rows count each time, and a
    corpus with no tokens yields an untrained model. Training is deterministic given the same
    partitions, core count and seed. To score the same documents afterwards, pass a single
    ``tokenized(docs)`` to both this function and ``score_documents``.
    """
    if not isinstance(docs, TokenizedCorpus):
        with tokenized(docs.select(F.lit(None).alias("doc_id"), "text")) as corpus:
            return train_masked_model(corpus, shape, training)
    model = _init_model(docs.rows, shape, training)
    for epoch in range(training.passes):
        model = replace(model, weights=_train_epoch(docs.rows, model, training, epoch))
    return model


def score_documents(docs: DataFrame | TokenizedCorpus, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    Texts are never truncated, and context windows never cross document boundaries. A null or empty
    text has no tokens, a log-likelihood of 0 and a null perplexity. Duplicate rows and null ids are
    scored normally, extra columns are ignored, and empty input yields an empty result.
    """
    schema = "doc_id bigint, row bigint, n_tokens bigint, by_network double, rare array<bigint>"
    rows = (
        docs.rows
        if isinstance(docs, TokenizedCorpus)
        else select_texts_with_row_id(docs)
    )
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(model.weights)
    network_scores = materialize(
        rows.mapInArrow(
            _make_partition_fn(_score_batches, model, broadcast_weights), schema
        ),
        "scores",
    )
    rare_token_scores = (
        network_scores.select("row", F.explode("rare").alias("token"))
        .join(model.rare_counts, "token", "left")
        .groupBy("row")
        .agg(F.sum(F.log(F.coalesce("count", F.lit(UNSEEN_COUNT)))).alias("by_counts"))
    )
    log_likelihood = F.col("by_network") + F.coalesce("by_counts", F.lit(0.0))
    scored = (
        network_scores.join(rare_token_scores, "row", "left")
        .orderBy("row")
        .select("doc_id", "n_tokens", log_likelihood.alias("pseudo_log_likelihood"))
    )
    mean_log_likelihood = F.try_divide("pseudo_log_likelihood", "n_tokens")
    return scored.withColumn("pseudo_perplexity", F.exp(-mean_log_likelihood))


def _init_model(rows: DataFrame, shape: Shape, training: TrainingConfig) -> MaskedModel:
    partial_counts = rows.mapInArrow(_count_tokens, "token bigint, count bigint")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )
    is_frequent = F.col("count") >= training.min_count
    frequent_counts = counts.where(is_frequent).toArrow().sort_by("token")
    rare_counts = counts.where(~is_frequent)
    shared_counts = np.full(training.shared_ids, UNSEEN_COUNT)
    for bucket, count in (
        rare_counts.groupBy(F.pmod("token", F.lit(len(shared_counts))))
        .sum("count")
        .collect()
    ):
        shared_counts[bucket] += count
    vocab_counts = np.concatenate([frequent_counts["count"].to_numpy(), shared_counts])
    ids = np.argsort(np.argsort(-vocab_counts, kind="stable"))
    shape = shape.holding(len(vocab_counts))
    counts_by_id = np.zeros(shape.vocabulary)
    counts_by_id[ids] = vocab_counts
    weights = WindowNetwork.from_counts(shape, counts_by_id, training.seed).weights
    return MaskedModel(
        shape,
        frequent_counts["token"].to_numpy(),
        ids,
        shared_counts,
        weights,
        rare_counts,
    )


def _train_epoch(
    rows: DataFrame, model: MaskedModel, training: TrainingConfig, number: int
) -> np.ndarray:
    """Train one replica per partition for epoch ``number`` and return the averaged weights.

    Each replica is shuffled in full, so ``rows`` should have no more partitions than cores.
    """
    schema = "part int, examples bigint, weights binary"
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(model.weights)
    replicas = rows.mapInArrow(
        _make_partition_fn(_train_replica, model, broadcast_weights, training, number),
        schema,
    )
    shards = (
        replicas.repartition("part").mapInArrow(_average_replicas, schema).collect()
    )
    broadcast_weights.destroy()
    weights = b"".join(shard.weights for shard in sorted(shards))
    return np.frombuffer(weights, np.float32) if shards else model.weights


def _make_partition_fn(
    work: Callable, model: MaskedModel, weights: Broadcast, *args
) -> Callable:
    """Bind the model and ``args`` to ``work`` for use with ``mapInArrow``.

    Only the weights are broadcast, so the broadcast needs no classes that executors may lack.
    """
    model_metadata = replace(model.for_tasks(), weights=np.empty(0))
    return lambda batches: work(
        replace(model_metadata, weights=weights.value), *args, batches
    )


def _count_tokens(batches: Batches) -> Batches:
    partial_counts, num_buffered = [], 0
    for block in blocks(batches):
        partial_counts.append((block.hashes, np.bincount(block.codes)))
        if (num_buffered := num_buffered + len(block.hashes)) >= _COUNTS_ADDED_AT_ONCE:
            yield _merge_counts(partial_counts)
            partial_counts, num_buffered = [], 0
    if num_buffered:
        yield _merge_counts(partial_counts)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    hashes, counts = zip(*partial_counts)
    codes, tokens = pd.factorize(np.concatenate(hashes), size_hint=len(hashes[0]))
    sums = np.bincount(codes, np.concatenate(counts, dtype=np.float64))
    return pa.record_batch({"token": tokens, "count": sums.astype(np.int64)})


class _Vocabulary:
    """Maps token hashes to ids.

    A direct-mapped cache holds the most frequent token in each bucket. It resolves most tokens in
    a single lookup, and only cache misses fall back to the full index.
    """

    def __init__(self, model: MaskedModel):
        self._index = pd.Index(model.tokens)
        self._ids = np.append(model.ids[: len(model.tokens)], -1)
        id_order = np.argsort(self._ids[:-1])
        buckets, first_indices = np.unique(
            self._cells(model.tokens[id_order]), return_index=True
        )
        self._table = np.full((2**_BUCKET_BITS, 2), -1)
        self._table[buckets] = np.stack([model.tokens, self._ids[:-1]], axis=1)[
            id_order[first_indices]
        ]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each hash, or -1 if it has no dedicated id."""
        cached_hashes, ids = self._table.take(self._cells(hashes), axis=0).T
        ids = ids.astype(np.int32)
        misses = np.flatnonzero((cached_hashes != hashes) | (ids < 0))
        ids[misses] = self._ids.take(self._index.get_indexer(hashes.take(misses)))
        return ids

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> (64 - _BUCKET_BITS)).view(np.int64)


class _Windows:
    """Context windows over a block of token ids, with padding between documents."""

    def __init__(self, block: TokenBlock, vocabulary: _Vocabulary, model: MaskedModel):
        shape = model.shape
        ids_by_code = vocabulary.ids(block.hashes)
        self._block = block
        self._is_rare = ids_by_code < 0
        shared_buckets = block.hashes[self._is_rare] % len(model.shared_counts)
        ids_by_code[self._is_rare] = model.ids[len(model.tokens) + shared_buckets]
        self.ids = ids = ids_by_code.take(block.codes)
        self.lengths = block.lengths
        padding = (len(self.lengths) + 1) * shape.reach
        self._places = np.arange(shape.reach, padding, shape.reach).repeat(self.lengths)
        self._places += np.arange(len(ids))
        self._padded = np.full(len(ids) + padding, shape.vocabulary, ids.dtype)
        self._padded[self._places] = ids
        self._sides = np.r_[-shape.reach : 0, 1 : shape.reach + 1]

    def rare(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and hashes of tokens that have no dedicated id."""
        indices = np.flatnonzero(self._is_rare.take(self._block.codes))
        return indices, self._block.hashes.take(self._block.codes.take(indices))

    def turns(self, passes: int) -> np.ndarray:
        """Return the epoch in which each token is masked, which depends only on its document."""
        doc_offsets = np.repeat(np.cumsum(self.lengths) + self.lengths, self.lengths)
        phases = (doc_offsets - np.arange(len(self.ids))) * _GOLDEN_RATIO
        return ((phases - np.floor(phases)) * passes).astype(int)

    def around(self, tokens: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the context ids and target ids for the given token indices."""
        positions = self._places[tokens]
        context_ids = [self._padded.take(positions + offset) for offset in self._sides]
        return np.stack(context_ids, axis=1), self.ids[tokens]


def _windows(
    model: MaskedModel, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, _Windows]]:
    vocabulary = _Vocabulary(model)
    for block in blocks(batches):
        yield block.docs, _Windows(block, vocabulary, model)


def _train_replica(
    model: MaskedModel, training: TrainingConfig, number: int, batches: Batches
) -> Batches:
    """Train a replica on one partition with AdaGrad. Masks are stable across task retries."""
    rng = np.random.default_rng(
        [training.seed, number, TaskContext.get().partitionId()]
    )
    network = WindowNetwork.filled(model.shape, model.weights)
    squared_grad_sums = WindowNetwork.filled(model.shape, np.float32(1e-6))
    num_examples = 0
    batch_size = max(training.batch_size, len(model.tokens) // 8)
    for _, windows in _windows(model, batches):
        is_masked = windows.turns(training.passes) == number
        if training.mask_share:
            is_masked |= rng.random(len(is_masked)) < training.mask_share
        masked_indices = np.flatnonzero(is_masked)
        num_steps = -(-len(masked_indices) // batch_size)
        for step in range(num_steps):
            _adagrad_step(
                network,
                squared_grad_sums,
                training,
                *windows.around(masked_indices[step::num_steps]),
            )
        num_examples += len(masked_indices)
    if num_examples:
        for shard_id, weights in enumerate(
            np.array_split(network.weights, _NUM_WEIGHT_SHARDS)
        ):
            yield _serialize_weight_shard(shard_id, num_examples, weights)


def _adagrad_step(
    network: WindowNetwork,
    squared_grad_sums: WindowNetwork,
    training: TrainingConfig,
    contexts: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Update only the rows this batch uses, since AdaGrad leaves zero-gradient weights as is."""
    subnetwork = network.part(network.rows_for(contexts, targets))
    network.descend(
        subnetwork,
        subnetwork.gradient(contexts, targets),
        squared_grad_sums,
        training.learning_rate,
    )


def _average_replicas(batches: Batches) -> Batches:
    """Average the replicas, weighted by example count.

    Replicas are streamed, so memory use does not grow with their number.
    """
    weighted_sums = defaultdict(float)
    example_counts = defaultdict(int)
    for chunk in iter_chunks(batches, "weights"):
        for shard_id, count, weights in zip(*chunk.to_pydict().values()):
            weighted_sums[shard_id] += count * np.frombuffer(
                weights, np.float32
            ).astype(np.float64)
            example_counts[shard_id] += count
    for shard_id, count in example_counts.items():
        yield _serialize_weight_shard(shard_id, count, weighted_sums[shard_id] / count)


def _serialize_weight_shard(
    part: int, examples: int, weights: np.ndarray
) -> pa.RecordBatch:
    weight_bytes = weights.astype(np.float32).tobytes()
    return pa.record_batch(
        {"part": np.int32([part]), "examples": [examples], "weights": [weight_bytes]}
    )


def _score_batches(model: MaskedModel, batches: Batches) -> Batches:
    network = WindowNetwork.filled(model.shape, model.weights)
    for chunk, windows in _windows(model, batches):
        token_scores, (rare_indices, rare_hashes) = (
            np.zeros(len(windows.ids)),
            windows.rare(),
        )
        token_scores[rare_indices] = -np.log(
            model.shared_counts[rare_hashes % len(model.shared_counts)]
        )
        for start in range(0, len(token_scores), _TOKENS_PER_BATCH):
            batch_slice = slice(start, start + _TOKENS_PER_BATCH)
            token_scores[batch_slice] += network.log_probabilities(
                *windows.around(batch_slice)
            )
        doc_indices = np.arange(len(chunk)).repeat(windows.lengths)
        doc_scores = np.bincount(doc_indices, token_scores, len(chunk)).astype(
            np.float64
        )
        offsets = np.searchsorted(doc_indices[rare_indices], np.arange(len(chunk) + 1))
        rare_hashes_by_doc = pa.ListArray.from_arrays(
            offsets.astype(np.int32), rare_hashes
        )
        yield pa.record_batch(
            [
                chunk["doc_id"],
                chunk["row"],
                windows.lengths,
                doc_scores,
                rare_hashes_by_doc,
            ],
            ["doc_id", "row", "n_tokens", "by_network", "rare"],
        )
