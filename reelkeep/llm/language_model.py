"""Score documents with a log-bilinear language model trained on the corpus itself.

The network predicts word classes, called units. Each of the most frequent words has its own unit,
and all other words are bucketed by suffix. A word's probability is its unit's probability given the
context, times its smoothed share of the unit's count. This keeps the network size fixed while the
model covers the full vocabulary and its probabilities sum to one.

Word counts are stored in a table. Only the head (a bounded set of the most frequent words) is
broadcast; rarer words are looked up with a join, which therefore has no hot keys. Training runs for
one epoch with parameter averaging: in each step, all tasks start from the same weights and train
on their own partition, and Spark averages the resulting weights.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, pmod, xxhash64

from reelkeep.llm.arrays import (
    from_lists,
    from_string_array,
    mix64,
    lengths_to_row_indices,
    to_list_array,
    to_string_array,
)
from reelkeep.llm.corpus import prepare_texts
from reelkeep.llm.log_bilinear import LogBilinear
from reelkeep.llm.tasks import Columns, map_batches, map_partitions
from reelkeep.llm.words import WordBatch
from reelkeep.operators.joins import lookup_join
from reelkeep.sources.files import Files
from reelkeep.workspace import materialize

# Additive smoothing pseudocount, also assigned to the unseen words of each suffix unit.
SMOOTHING = 0.1
# End-of-text token, always first in the head vocabulary. Words are never empty, so it is unique.
END_TOKEN = ""

_SUFFIX_BYTES = 3
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, head_logs double, gain double, rare array<string>"
)


@dataclass(frozen=True)
class ModelSize:
    """Size settings for the network and broadcast head vocabulary. No setting excludes any text."""

    word_units: int = 1024
    ending_units: int = 1024
    dimensions: int = 16
    head_words: int = 250_000
    averaging_steps: int = 3
    seed: int = 0


@dataclass(frozen=True)
class _HeadVocabulary:
    """The end token, then the top ``words`` by descending count, plus the word-to-unit mapping."""

    words: pa.Array
    counts: np.ndarray
    word_units: int
    ending_units: int

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the head vocabulary, or -1 if it is missing."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def units_of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word, including out-of-vocabulary words."""
        data, offsets = from_string_array(words)
        data = np.append(data, np.uint8(0))
        suffix = np.zeros(len(words), np.uint64)
        for from_end in range(1, _SUFFIX_BYTES + 1):
            suffix = (
                suffix << 8 | data[np.maximum(offsets[1:] - from_end, offsets[:-1])]
            )
        suffix_unit_ids = self.word_units + (mix64(suffix) % self.ending_units).astype(
            np.int64
        )
        word_unit_ids = (
            pc.index_in(words, self.words[: self.word_units]).fill_null(-1).to_numpy()
        )
        return np.where(word_unit_ids < 0, suffix_unit_ids, word_unit_ids)

    def examples(self, words: WordBatch, strings: pa.Array) -> np.ndarray:
        """Return one unit trigram per word and end token. Texts are left-padded with end tokens."""
        padded = np.insert(self.units_of(strings), np.repeat(words.bounds, 2), 0)
        trigrams = np.lib.stride_tricks.sliding_window_view(padded, 3)
        return np.delete(
            trigrams, words.bounds[1:] + 2 * np.arange(len(words.counts)) + 1, axis=0
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds each ``word`` in the training texts and its ``count``."""

    counts: DataFrame
    token_count: int
    distinct_count: int
    head: _HeadVocabulary
    network: LogBilinear

    def save(self, path: str) -> None:
        """Write the model atomically to a new directory."""
        files = Files(self.counts.sparkSession)
        head = self.head
        buffer = io.BytesIO()
        word_bytes, offsets = from_string_array(head.words)
        np.savez(
            buffer,
            sizes=[
                self.token_count,
                self.distinct_count,
                head.word_units,
                head.ending_units,
            ],
            spellings=word_bytes,
            bounds=offsets,
            head_counts=head.counts,
            prior=self.network.prior,
            weights=self.network.weights,
        )
        with files.staging(files.qualified(path).rpartition("/")[0]) as staging_dir:
            self.counts.write.parquet(f"{staging_dir}/counts")
            files.write_bytes(f"{staging_dir}/network.npz", buffer.getvalue())
            files.rename(staging_dir, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model for comparable scores across corpora. Counts are not collected."""
        [content] = (
            spark.read.load(f"{path}/network.npz", "binaryFile")
            .select("content")
            .first()
        )
        arrays = np.load(io.BytesIO(content))
        token_count, distinct_count, *units = arrays["sizes"].tolist()
        words = to_string_array(arrays["spellings"], arrays["bounds"])
        return cls(
            spark.read.parquet(f"{path}/counts"),
            token_count,
            distinct_count,
            _HeadVocabulary(words, arrays["head_counts"], *units),
            LogBilinear(arrays["prior"], arrays["weights"]),
        )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[WordBatch, pa.Array]:
    words = WordBatch.split(pc.ascii_lower(batch["text"]))
    return words, words.strings()


def _count_batch(batch: pa.RecordBatch) -> Columns:
    words, counts = _tokenize_batch(batch)[1].value_counts().flatten()
    return pa.concat_arrays([words, pa.array([END_TOKEN])]), np.append(
        counts, batch.num_rows
    )


def _count_units(head: Broadcast, batch: pa.RecordBatch) -> Columns:
    return head.value.units_of(batch["word"]), batch["count"]


def _train_partition(
    head: Broadcast,
    network: LogBilinear,
    seed: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    network = replace(network, weights=network.weights.copy())
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    (num_rows, width), token_count = network.weights.shape, 0
    squared_grads = np.full(num_rows, 0.1, np.float32)
    for batch in batches:
        examples = head.value.examples(*_tokenize_batch(batch))
        network.train(examples, squared_grads, rng)
        token_count += len(examples)
    if token_count:
        weights = to_list_array(
            network.weights.ravel(), np.arange(num_rows + 1) * width
        )
        yield np.arange(num_rows), np.full(num_rows, token_count), weights


def _train_network(
    texts: DataFrame, head: Broadcast, network: LogBilinear, size: ModelSize
) -> LogBilinear:
    tokens = col("tokens").cast("double")
    means = [
        F.sum(col("weights")[i] * tokens) / F.sum(tokens)
        for i in range(size.dimensions)
    ]
    for step in range(size.averaging_steps):
        shard = texts.where(pmod(xxhash64("doc_id"), lit(size.averaging_steps)) == step)
        train = partial(_train_partition, head, network, [size.seed, step])
        task_weights = map_partitions(
            shard, train, "row int, tokens bigint, weights array<float>"
        )
        averaged = (
            task_weights.groupBy("row").agg(array(*means).alias("weights")).toArrow()
        )
        if averaged.num_rows:
            values, _ = from_lists(averaged.sort_by("row")["weights"].combine_chunks())
            weights = values.astype(np.float32).reshape(network.weights.shape)
            network = replace(network, weights=weights)
    return network


def _build_head_vocabulary(counts: DataFrame, size: ModelSize) -> _HeadVocabulary:
    sort_keys = [col("word") != END_TOKEN, desc("count"), "word"]
    top = counts.orderBy(*sort_keys).limit(size.head_words).toArrow()
    if not top.num_rows:
        top = pa.table({"word": [END_TOKEN], "count": [0]})
    words = top["word"].combine_chunks()
    word_units = min(size.word_units, top.num_rows)
    return _HeadVocabulary(
        words, top["count"].to_numpy(), word_units, size.ending_units
    )


def train_language_model(
    documents: DataFrame, size: ModelSize = ModelSize()
) -> LanguageModel:
    """Train a model on every token, using the same preprocessing as ``score_documents``.

    An empty corpus produces an empty vocabulary and a uniform distribution over units.
    """
    texts = prepare_texts(documents)
    partial_counts = map_batches(texts, _count_batch, "word string, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    head = _build_head_vocabulary(counts, size)
    head_broadcast = texts.sparkSession.sparkContext.broadcast(head)

    units = map_batches(
        counts, partial(_count_units, head_broadcast), "unit int, count bigint"
    )
    totals = units.groupBy("unit").agg(F.sum("count"), count("*")).toArrow()
    unit_ids, token_counts, distinct_counts = (column.to_numpy() for column in totals)
    # Reserve probability mass for each suffix unit's unseen words, and for an unseen end token.
    mass = SMOOTHING * (
        np.arange(head.word_units + head.ending_units) >= head.word_units
    )
    mass[unit_ids] += token_counts + SMOOTHING * distinct_counts
    mass = np.maximum(mass, SMOOTHING)

    untrained = LogBilinear.untrained(mass / mass.sum(), size.dimensions, size.seed)
    network = _train_network(texts, head_broadcast, untrained, size)
    return LanguageModel(
        counts, int(token_counts.sum()), int(distinct_counts.sum()), head, network
    )


def _score_batch(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    head, network, log_normalisers = shared.value
    words, strings = _tokenize_batch(batch)
    gains = network.log_gains(head.examples(words, strings), log_normalisers)
    word_ids = head.places_of(strings)
    log_counts = np.append(np.log10(head.counts + SMOOTHING), 0)
    rare_positions = np.flatnonzero(word_ids < 0)
    return (
        batch["doc_id"],
        words.counts + 1,
        np.bincount(
            lengths_to_row_indices(words.counts), log_counts[word_ids], batch.num_rows
        )
        + log_counts[0],
        np.bincount(lengths_to_row_indices(words.counts + 1), gains) / log(10),
        to_list_array(
            strings.take(rare_positions), np.searchsorted(rare_positions, words.bounds)
        ),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

    Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended.
    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the smoothed
    unigram baseline. Count ties in the head vocabulary are broken lexicographically.

    Null or empty text is scored as just the end token, and empty input returns no rows. Rows with a
    null id are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    texts = prepare_texts(documents)
    head = model.head
    network = model.network
    shared = texts.sparkSession.sparkContext.broadcast(
        (head, network, network.log_normalisers())
    )
    partial_scores = materialize(
        map_batches(texts, partial(_score_batch, shared), _PARTIAL_SCORES_SCHEMA)
    )
    rare_words = partial_scores.select("doc_id", explode("rare").alias("word"))
    rare_scores = (
        lookup_join(rare_words, model.counts, "word")
        .groupBy("doc_id")
        .agg(
            count("*").alias("found"),
            F.sum(F.log10(col("count") + SMOOTHING)).alias("logs"),
        )
    )
    scored = (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_scores, "doc_id", "left")
        .fillna(0)
    )

    n_tokens = col("n_tokens")
    n_unseen = col("rare") - col("found")
    log_count_sum = col("head_logs") + col("logs") + n_unseen * log10(SMOOTHING)
    base_mass = model.token_count + SMOOTHING * (model.distinct_count + 1)
    mass = model.token_count + SMOOTHING * (
        max(model.distinct_count, 1) + head.ending_units
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        (n_tokens - n_unseen - int(model.token_count == 0)).alias("n_known"),
        (log_count_sum - n_tokens * log10(base_mass)).alias("base_score"),
        (log_count_sum - n_tokens * log10(mass) + col("gain")).alias("score"),
    )
