"""Queries that run the operators on the tables in a data directory with production settings.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2

from reelkeep.llm.corpus import in_fold, read_documents, read_table
from reelkeep.llm.decontamination import mark_contaminated
from reelkeep.llm.language_model import score_documents, train_language_model
from reelkeep.llm.lexicon_learning import learn_lexicon
from reelkeep.llm.line_dedup import dedupe_lines
from reelkeep.llm.packing import split_into_pieces, assign_pieces_to_sequences
from reelkeep.llm.simhash import find_near_duplicates
from reelkeep.llm.substring_dedup import remove_repeated_passages
from reelkeep.llm.threshold_search import quantize, search_top_k
from reelkeep.llm.token_store import write_token_store
from reelkeep.llm.toxicity import THRESHOLD, score_toxicity

# (holdout fold, number of folds) for each model.
TOXICITY_HOLDOUT_FOLD = (2, 4)
LANGUAGE_HOLDOUT_FOLD = (0, 10)

PACKING_END_ID = 0


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the holdout fold."""
    return read_table(spark, data_dir, "labels").where(~in_fold(*TOXICITY_HOLDOUT_FOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from the training labels."""
    documents = read_documents(spark, data_dir)
    lexicon = learn_lexicon(documents, training_labels(spark, data_dir))
    return score_toxicity(documents, lexicon).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelt",
        "n_mentions",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, allowing some word substitutions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contaminated(read_documents(spark, data_dir), benchmark)


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across all documents, keeping the first occurrence."""
    return dedupe_lines(read_documents(spark, data_dir), window=3).drop("removed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by transitively linking SimHash fingerprints within Hamming distance 4."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by integer inner product.

    Self-matches are excluded.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return search_top_k(queries, vectors, k=5, skip_own=True)


def packing_plan(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each piece's sequence assignment, with a checksum in place of its token ids."""
    pieces = split_into_pieces(documents, tokenizer_path, PACKING_END_ID)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents, each terminated by token id 0, into sequences of 2048 tokens."""
    return packing_plan(
        read_documents(spark, data_dir), tokenizer_path or default_tokenizer()
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write all documents to a token store with end id 2, then read back and checksum the ids."""
    documents = read_documents(spark, data_dir)
    path = tokenizer_path or default_tokenizer()
    store = write_token_store(documents, path, end_id=2, target=target)
    stored = store.fetch(store.keys(spark))
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all but the holdout fold."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_HOLDOUT_FOLD)
    model = train_language_model(documents.where(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.token_count).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def words_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window=35)
    text_hash = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", text_hash)
