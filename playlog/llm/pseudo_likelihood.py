"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each token is masked in turn and predicted from its left and right context; the document score is the sum of the
log probabilities. Tokens are lowercased alphanumeric runs and runs of other symbols.

The network predicts frequent tokens directly. All others share one rare-token class, within which probability
is proportional to corpus frequency. The rare-token counts are stored in a table that grows with the corpus.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from playlog.llm.arrays import to_list_array, parent_indices
from playlog.llm.corpus import disable_broadcast, select_texts, working_space
from playlog.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    iter_chunks,
    map_batches,
    sum_over_partitions,
)
from playlog.llm.window_network import WindowNetwork
from playlog.llm.words import WORDS_AND_SYMBOLS, split_words
from playlog.sources.scratch import materialize, materialize_with_total


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Training runs for ``averagings`` rounds. Each document is used in exactly one round, with a ``mask_rate``
    fraction of its tokens predicted. The network has ``vocabulary_size`` outputs. Rare context tokens are hashed
    into ``rare_embeddings`` embedding vectors.
    """

    vocabulary_size: int = 2**14
    radius: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    mask_rate: float = 1.0
    averagings: int = 3
    learning_rate: float = 0.1
    seed: int = 0
    rare_embeddings: int = 2**14


@dataclass(frozen=True)
class MaskedModel:
    """A trained network plus ``rare_counts``, the count ``n`` of each out-of-vocabulary ``token``.

    The counts sum to ``n_rare_tokens``. They are a DataFrame, so the model is broadcast without them.
    """

    vocabulary: np.ndarray
    n_rare_tokens: int
    network: WindowNetwork
    parameters: np.ndarray
    rare_counts: DataFrame | None

    @cached_property
    def _numbers(self) -> pd.Index:
        return pd.Index(self.vocabulary)

    def _numbered(self, hashes: np.ndarray) -> np.ndarray:
        token_ids = self._numbers.get_indexer(hashes) + 1
        rare_indices = np.flatnonzero(token_ids == 0)
        token_ids[rare_indices] = (
            self.network.padding + 1 + hashes[rare_indices] % self.network.n_variants
        )
        return token_ids

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts, returning flattened token ids and per-text offsets."""
        words = split_words(texts, WORDS_AND_SYMBOLS)
        return self._numbered(words.hashes().view(np.int64)), words.offsets

    def log_likelihoods(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's token count, log-likelihood assuming rare-token counts of 1, and rare-token hashes."""
        words = split_words(texts, WORDS_AND_SYMBOLS)
        hashes = words.hashes().view(np.int64)
        tokens = self._numbered(hashes)
        offsets = words.offsets
        order = self.network.by_class(tokens)
        n_tokens = np.diff(offsets)
        contexts = self.network.windows(tokens, offsets, order)
        targets = tokens[order]
        scores = self.network.log_probabilities(self.parameters, contexts, targets)
        scores[targets > self.network.padding] -= math.log(max(self.n_rare_tokens, 1))
        text_scores = np.bincount(
            parent_indices(n_tokens)[order], scores, len(texts)
        ).astype(np.float64)
        rare_indices = np.flatnonzero(tokens > self.network.padding)
        return (
            n_tokens,
            text_scores,
            to_list_array(hashes[rare_indices], np.searchsorted(rare_indices, offsets)),
        )


def _count_tokens(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
        tokens, counts = np.unique(
            split_words(chunk["text"], WORDS_AND_SYMBOLS).hashes(), return_counts=True
        )
        yield pa.record_batch({"token": tokens.view(np.int64), "n": counts})


def _init_model_from_frequencies(
    texts: DataFrame, config: TrainingConfig
) -> MaskedModel:
    """Count all tokens in the corpus and initialize a model from their frequencies."""
    with working_space(texts.sparkSession) as persist_result:
        partial_counts = map_batches(texts, _count_tokens, "token bigint, n bigint")
        counts = partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
        counts, total = materialize_with_total(counts, col("n"))
        top_tokens = materialize(
            counts.orderBy(desc("n"), "token").limit(config.vocabulary_size - 1)
        )
        rare_counts = persist_result(
            counts.join(broadcast(top_tokens), "token", "left_anti")
        )
        top_tokens = top_tokens.toArrow().sort_by(
            [("n", "descending"), ("token", "ascending")]
        )
    n_rare_tokens = total - int(top_tokens["n"].to_numpy().sum())
    frequencies = np.append(n_rare_tokens, top_tokens["n"].to_numpy())
    network = WindowNetwork(
        frequencies,
        config.radius,
        config.embedding_size,
        config.hidden_size,
        config.rare_embeddings,
    )
    parameters = network.initial_parameters(np.random.default_rng(config.seed))
    return MaskedModel(
        top_tokens["token"].to_numpy(), n_rare_tokens, network, parameters, rare_counts
    )


def _descend(
    model: MaskedModel, batches: Batches, config: TrainingConfig, round_index: int
) -> np.ndarray | None:
    """Run Adagrad on a partition. Return the parameter delta weighted by the example count, followed by that count."""
    rng = np.random.default_rng(
        [config.seed, round_index, TaskContext.get().partitionId()]
    )
    network = model.network
    parameters = model.parameters.copy()
    squared_grad_sums = np.ones_like(parameters)
    n_examples = 0
    for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
        tokens, offsets = model.tokens(chunk["text"])
        masked = rng.choice(
            len(tokens), math.ceil(len(tokens) * config.mask_rate), replace=False
        )
        contexts = network.windows(tokens, offsets, masked)
        targets = tokens[masked]
        network.learn(
            parameters, squared_grad_sums, contexts, targets, config.learning_rate
        )
        n_examples += len(masked)
    return (
        np.append((parameters - model.parameters) * n_examples, n_examples)
        if n_examples
        else None
    )


def _train_round(
    texts: DataFrame, model: MaskedModel, config: TrainingConfig, round_index: int
) -> MaskedModel:
    """Train a model replica on each partition and average the parameters, weighted by example count."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        replace(model, rare_counts=None)
    )
    total = sum_over_partitions(
        texts,
        lambda batches: _descend(broadcast_model.value, batches, config, round_index),
        len(model.parameters) + 1,
    )
    broadcast_model.destroy()
    return replace(model, parameters=model.parameters + total[:-1] / max(total[-1], 1))


def train_masked_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> MaskedModel:
    """Build the vocabulary and train the network on all rows. Return an untrained model if there are no tokens."""
    texts = select_texts(documents, id_column, text_column)
    model = _init_model_from_frequencies(texts.select("text"), config)
    for round_index in range(config.averagings):
        shard = texts.where(
            pmod(xxhash64("doc_id"), lit(config.averagings)) == round_index
        )
        model = _train_round(shard.select("text"), model, config, round_index)
    return model


def score_documents(
    documents: DataFrame,
    model: MaskedModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a materialized table of each row's ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``.

    Text is never shuffled; only rare-token hashes are, to join them with their counts. Tokens not seen in
    training are scored as if they had occurred once.

    Perplexity is per token, and outliers in either direction suggest low quality: garbled text scores far above
    prose, and repetitive junk that is common in the corpus far below. Null or empty text has no tokens, a
    log-likelihood of 0 and a null perplexity. Duplicate rows and rows with a null id are scored normally.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        replace(model, rare_counts=None)
    )

    def score_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            columns = [
                chunk["doc_id"],
                *broadcast_model.value.log_likelihoods(chunk["text"]),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_tokens", "if_seen_once", "rare"]
            )

    texts = select_texts(documents, id_column, text_column)
    with working_space(documents.sparkSession) as persist_result:
        base_scores = map_batches(
            texts,
            score_batches,
            "doc_id bigint, n_tokens bigint, if_seen_once double, rare array<bigint>",
        )
        base_scores = materialize(
            base_scores.withColumn("row", monotonically_increasing_id())
        )
        # Skip counts of 1, since log(1) = 0. A shuffle hash join avoids sorting all token occurrences.
        counts = model.rare_counts.where("n > 1").hint("shuffle_hash")
        occurrences = base_scores.select("row", explode("rare").alias("token")).join(
            counts, "token"
        )
        adjustments = disable_broadcast(
            occurrences.groupBy("row").agg(F.sum(log("n")).alias("gain"))
        )
        joined = (
            base_scores.drop("rare")
            .join(adjustments, "row", "left")
            .fillna({"gain": 0})
            .orderBy("row")
        )
        log_likelihood = col("if_seen_once") + col("gain")
        scores = persist_result(
            joined.select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        )
    return scores.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )
