"""A fastText-style quality classifier on supervised subword embeddings (Joulin et al., 2017).

Word unigrams, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented
by the mean of its embeddings, which a softmax layer classifies as low or high quality. Both are trained with SGD.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.rows import (
    limit_arrow_batch_size,
    sample_at_most,
    deduplicate_by_id,
    sanitize_text,
)
from gaugecast.llm.words import (
    GOLDEN_RATIO_64,
    to_bytes_and_offsets,
    chunk_by_bytes,
    split_words,
)
from gaugecast.operators.lookup import broadcast_if_small
from gaugecast.scratch import checkpoint

_CHAR_NGRAM_SIZES = (2, 3, 4)
# Approximate characters per word. Repeating word features this often weights each feature type equally in the mean.
_WORD_WEIGHT = 6
# The softmax layer is updated on every step, most embeddings rarely. At their learning rate, gradient noise would
# shrink its weights to zero.
_OUTPUT_LEARNING_RATE = 0.01
# Special rows of the embedding table. Every text has an end-of-text feature, so even an empty one has a feature.
# All bigrams of a repeated word share one row, so that repetition is detected even for unseen words.
_END_OF_TEXT, _REPEATED_WORD = 0, 1
_NUM_WEIGHT_CHUNKS = 64


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. At most `max_rows` labelled documents are sampled, and none is truncated.

    Rows are hash-partitioned by id across `shards` tasks. Each runs one epoch of SGD from the same weights, and the
    results are averaged. The model therefore depends on this config and the data, but not on the cluster.
    """

    max_rows: int = 20_000
    hash_bits: int = 18
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 3.0
    shards: int = 4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hashed feature, and the softmax weights of the low- and high-quality classes."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the `text` column is high quality. A null text is scored as an empty string."""
        limit_arrow_batch_size(spark)
        # The model is linear up to the softmax, so scoring needs only one scalar per feature.
        broadcast_margins = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            margins = broadcast_margins.value
            means = [
                margins.take(features).mean(dtype=np.float64)
                for features in _extract_hashed_features(texts, len(margins))
            ]
            return pa.array((1 + np.tanh(np.array(means) / 2)) / 2)

        return predict_quality(sanitize_text())


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in `labels_df` (`doc_id`, `quality`).

    Other labels, null labels and rows with a null id are ignored. Rows are deduplicated by id. With no training
    examples, the model scores every text 0.5.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    valid_labels_df = deduplicate_by_id(
        labels_df.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality"),
        "doc_id",
    )
    sampled_labels_df = sample_at_most(
        valid_labels_df.join(docs_df, "doc_id", "left_semi"),
        "doc_id",
        config.max_rows,
        config.seed,
    )
    texts_df = deduplicate_by_id(
        docs_df.select("doc_id", sanitize_text().alias("text")), "doc_id"
    )
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(config.shards)).cast("int")
    examples_df = texts_df.join(
        broadcast_if_small(sampled_labels_df), "doc_id"
    ).withColumn("shard", shard)
    sharded_df = checkpoint(examples_df.repartitionById(config.shards, "shard"))
    direction = np.random.default_rng(config.seed).normal(size=config.dimensions)
    output = np.outer([-1, 1], direction / np.linalg.norm(direction)).astype(np.float32)
    model = QualityModel(
        np.zeros((2**config.hash_bits, config.dimensions), np.float32), output
    )
    for epoch in range(0 if sharded_df.isEmpty() else config.epochs):
        model = _train_epoch(model, sharded_df, config, epoch)
    return model


def score_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`, else 0), replacing existing columns of those names.

    Every row is scored on its full text alone, including duplicates and rows with a null id.
    """
    scored_df = docs_df.withColumn("score", model.score(docs_df.sparkSession))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality_documents(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return, unchanged, the rows that `score_quality` predicts to be high quality."""
    return docs_df.filter(model.score(docs_df.sparkSession) >= threshold)


def _extract_hashed_features(texts: pa.Array, num_buckets: int) -> Iterator[np.ndarray]:
    """Yield the embedding table indices of each text's features, including duplicates."""
    shift = 64 - (num_buckets - 1).bit_length()
    for chunk in chunk_by_bytes(texts, 1 << 17):
        words = split_words(chunk)
        unigrams, bigrams = (
            (words.ngrams(size) >> shift).astype(np.int32) for size in (1, 2)
        )
        bigrams[:-1][words.hashes[:-1] == words.hashes[1:]] = _REPEATED_WORD

        code_points = np.frombuffer(
            to_bytes_and_offsets(chunk)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_offsets = np.concatenate(
            ([0], np.cumsum(pc.utf8_length(chunk).to_numpy()))
        ).tolist()
        rolling_hash, char_ngrams = code_points * GOLDEN_RATIO_64, {}
        for size in range(2, max(_CHAR_NGRAM_SIZES) + 1):
            rolling_hash = (
                rolling_hash[:-1] + code_points[size - 1 :]
            ) * GOLDEN_RATIO_64
            char_ngrams[size] = (rolling_hash >> shift).astype(np.int32)

        for word_start, word_end, char_start, char_end in zip(
            words.bounds, words.bounds[1:], char_offsets, char_offsets[1:]
        ):
            word_features = [
                unigrams[word_start:word_end],
                bigrams[word_start:word_end][:-1],
            ] * _WORD_WEIGHT
            char_features = [
                char_ngrams[size][char_start : max(char_start, char_end - size + 1)]
                for size in _CHAR_NGRAM_SIZES
            ]
            yield np.concatenate(
                ([_END_OF_TEXT], *word_features, *char_features), dtype=np.int32
            )


def _train_epoch(
    model: QualityModel,
    sharded_df: DataFrame,
    config: QualityTrainingConfig,
    epoch: int,
) -> QualityModel:
    """Train on each shard locally, then average the weights in chunks so that the driver collects only the mean."""
    broadcast_weights = sharded_df.sparkSession.sparkContext.broadcast(
        np.vstack((model.embeddings, model.output))
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            examples = pa.Table.from_batches(batches)
            weights = broadcast_weights.value.copy()
            _run_sgd(QualityModel(weights[:-2], weights[-2:]), examples, config, epoch)
            shard_metadata = {
                "shard": [examples["shard"][0].as_py()],
                "rows": [len(examples)],
            }
            for chunk_id, chunk in enumerate(
                np.array_split(weights, _NUM_WEIGHT_CHUNKS)
            ):
                yield pa.record_batch(
                    {
                        **shard_metadata,
                        "piece": [chunk_id],
                        "weights": [chunk.tobytes()],
                    }
                )

    def average_weights(shard_chunks: pa.Table) -> pa.Table:
        shard_chunks = shard_chunks.sort_by("shard")
        weights = (
            to_bytes_and_offsets(shard_chunks["weights"])[0]
            .view(np.float32)
            .reshape(len(shard_chunks), -1)
        )
        mean = np.average(
            weights, axis=0, weights=shard_chunks["rows"].to_numpy()
        ).astype(np.float32)
        return pa.table(
            {"piece": shard_chunks["piece"][:1], "weights": [mean.tobytes()]}
        )

    shard_weights_df = sharded_df.mapInArrow(
        train_shard, "shard long, rows long, piece long, weights binary"
    )
    chunks = sorted(
        shard_weights_df.groupBy("piece")
        .applyInArrow(average_weights, "piece long, weights binary")
        .collect()
    )
    broadcast_weights.destroy()
    weights = np.frombuffer(
        b"".join(chunk.weights for chunk in chunks), np.float32
    ).reshape(-1, config.dimensions)
    return QualityModel(weights[:-2], weights[-2:])


def _run_sgd(
    model: QualityModel, examples: pa.Table, config: QualityTrainingConfig, epoch: int
) -> None:
    """Update the model in place with one SGD step per document, in shuffled order.

    The learning rate decays linearly to zero over the whole training run.
    """
    embeddings = model.embeddings
    output = model.output
    shuffled_indices = np.random.default_rng([config.seed, epoch]).permutation(
        np.argsort(examples["doc_id"].to_numpy())
    )
    examples = examples.take(shuffled_indices)
    learning_rates = config.learning_rate * (
        1 - (epoch + np.arange(len(examples)) / len(examples)) / config.epochs
    )
    doc_features = _extract_hashed_features(
        examples["text"].combine_chunks(), len(embeddings)
    )
    for features, label, lr in zip(
        doc_features, examples["quality"].to_pylist(), learning_rates.tolist()
    ):
        feature_ids, counts = np.unique(features, return_counts=True)
        frequencies = (counts / len(features)).astype(np.float32)
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = frequencies @ vectors
        logits = output @ hidden
        grad_logits = np.exp(logits - np.logaddexp(*logits))
        grad_logits[int(label)] -= 1
        # Normalize the update so that the mean embedding's step size is independent of the number of features.
        embeddings[feature_ids] = vectors - np.outer(
            frequencies * (lr / (frequencies @ frequencies)), grad_logits @ output
        )
        output -= (
            _OUTPUT_LEARNING_RATE
            * lr
            * np.outer(grad_logits, hidden)
            / (1 + hidden @ hidden)
        )
