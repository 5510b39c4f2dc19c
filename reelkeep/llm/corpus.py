"""Corpus readers and the input normalisation rules shared by all operators.

- Rows with a null id are dropped, since no result could reference them.
- Rows are deduplicated by id, keeping the lexicographically greatest text.
- Null text becomes an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Other columns are ignored regardless of name. Filters pass them through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from reelkeep.llm.tasks import prepare
from reelkeep.operators.joins import broadcast_if_small
from reelkeep.sources.files import Files
from reelkeep.workspace import materialize_with_count

# Spark cannot split a Parquet row group. Repartitioning a few files is worthwhile within this
# range of bytes per task; larger files already have enough row groups.
_REPARTITION_BYTES_RANGE = (512 * 1024, 16 * 1024**2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if it has too few files to use all cores."""
    documents, (min_bytes, max_bytes) = (
        read_table(spark, data_dir, "documents"),
        _REPARTITION_BYTES_RANGE,
    )
    file_count, total_bytes = Files(spark).usage(f"{data_dir}/documents.parquet")
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // min_bytes
    )
    if file_count < num_partitions and total_bytes < num_partitions * max_bytes:
        return documents.repartition(num_partitions, "doc_id")
    return documents


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``value`` for each id.

    The id column is checked first, so full rows are shuffled only if there are duplicates.
    """
    prepare(df.sparkSession)
    df = df.where(col(key).isNotNull())
    if not df.select(key).groupBy(key).count().where("count > 1").count():
        return df
    sort_key = struct(value, xxhash64(to_json(struct("*"))))
    packed = df.select(key, struct("*").alias("row"), sort_key.alias("order"))
    return packed.groupBy(key).agg(max_by("row", "order").alias("row")).select("row.*")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as valid UTF-8. Expects one row per id."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return documents.select(col("doc_id").cast("bigint"), text.alias("text"))


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``text`` per document, applying this module's input rules."""
    return select_id_and_text(deduplicate_by_id(documents.select("doc_id", "text")))


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``excluded`` on id. Texts are shuffled only if the ids cannot be broadcast."""
    ids = broadcast_if_small(*materialize_with_count(excluded.select("doc_id")))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` in an even, deterministic split of the corpus."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
