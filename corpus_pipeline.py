"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages drop rows with a null id,
deduplicate by id (keeping the maximum text value), treat null text as empty, never truncate text,
and return no rows for empty input. Every stage except the last preserves its input columns,
regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, raise_error, when

from reelkeep.llm.corpus import read_documents, read_table
from reelkeep.llm.decontamination import drop_contaminated
from reelkeep.llm.lexicon_learning import learn_lexicon
from reelkeep.llm.line_dedup import drop_repeated_lines
from reelkeep.llm.packing import PIECE_KEY, split_into_pieces, join_sequences
from reelkeep.llm.queries import (
    PACKING_END_ID,
    default_tokenizer,
    packing_plan,
    training_labels,
)
from reelkeep.llm.simhash import drop_near_duplicates
from reelkeep.llm.toxicity import drop_toxic
from reelkeep.sources.files import Files
from reelkeep.workspace import output_folder, temporary_steps


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic. Nothing is dropped if no training label is toxic."""
    return drop_toxic(docs, learn_lexicon(docs, training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of three-line spans, drop documents left empty, and update ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. An empty benchmark drops nothing."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences with EOS token id 0, returning a row per piece."""
    return packing_plan(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to ``<target>/<stage>``, which the next stage reads. Output is published only
    once complete, so rerunning with the same ``target`` resumes after the last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    files = Files(spark)
    output_dir = output_folder(spark, target, "corpus")
    for name, stage in STAGES:
        if not files.exists(path := f"{output_dir}/{name}"):
            with temporary_steps(spark), files.staging(output_dir) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
                files.rename(staging_dir, path)
        docs = spark.read.parquet(path)
    return docs


def load_training_sequences(spark: SparkSession, target: str) -> DataFrame:
    """Build token id sequences from a completed run's packing plan, using ``join_sequences``.

    The retained documents are tokenized again. Evaluating the result fails if a piece does not
    match the plan, for example because the tokenizer changed.
    """
    docs, plan_df = (spark.read.parquet(f"{target}/{name}") for name, _ in STAGES[-2:])
    pieces_df = split_into_pieces(docs, default_tokenizer(), PACKING_END_ID).select(
        *PIECE_KEY, "ids"
    )
    mismatch_error = raise_error(
        format_string("document %d is not as it was packed", "doc_id")
    )
    ids = when(crc32("ids") == col("ids_crc32"), col("ids")).otherwise(mismatch_error)
    return join_sequences(
        plan_df.join(pieces_df, PIECE_KEY, "full_outer").withColumn("ids", ids)
    )
