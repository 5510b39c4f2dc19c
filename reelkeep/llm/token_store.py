"""A tokenized corpus stored as raw binary shards, with constant-time lookup by document id.

Directory layout:

- ``shards/<n>.bin``: raw little-endian token ids, in ascending order of document id;
- ``index/<n>.mph``: a key count, the pilots of a minimal perfect hash, and one entry per slot;
- ``contents/``: a Parquet manifest of the documents, since a perfect hash cannot list its keys;
- ``store.json``: the token id dtype and number of index partitions, written last.

A key's fingerprint determines its index partition and slot. Each entry also stores the fingerprint,
so lookups can reject unknown keys. The fingerprint is XXH64 of the document id, unique to each id.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from reelkeep.llm.corpus import prepare_texts
from reelkeep.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from reelkeep.llm.storage import (
    create_output_folder,
    create_file,
    open_buffered,
    open_file,
)
from reelkeep.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_group_pairs,
    map_partitions,
    task_count,
)
from reelkeep.llm.tokenizing import Encoder, encoder_for, broadcast_tokenizer
from reelkeep.workspace import save

_INT64_STRUCT = struct.Struct("<q")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<u4"),
        ("shard", "<u4"),
    ]
)
_CONTENTS_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"
_LOCATIONS_SCHEMA = (
    "doc_id bigint, start bigint, offset bigint, n_tokens bigint, shard bigint"
)
_FETCH_RESULT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Must match the seed of Spark's built-in xxhash64.
_FINGERPRINT_SEED = 42
# Adjacent documents are read by the same task, in chunks of this many token ids.
_IDS_PER_CHUNK = 2**20


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:07d}.bin"


def _index_path(folder: str, part: int) -> str:
    return f"{folder}/index/{part:07d}.mph"


def _with_index_parts(rows: DataFrame, num_parts: int) -> DataFrame:
    """Add each key's ``fingerprint`` and its index partition, ``part``."""
    fingerprint = xxhash64("doc_id")
    return rows.withColumns(
        {"fingerprint": fingerprint, "part": pmod(fingerprint, lit(num_parts))}
    )


def _split_by_keys(batch: pa.RecordBatch, *keys: np.ndarray) -> list[pa.RecordBatch]:
    """Split a batch wherever any of the keys changes."""
    boundaries = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1), batch.num_rows]
    return [batch[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Fetch the items at ``indices`` of an array at byte ``base_offset`` with one range read."""
    start = int(indices.min())
    end = int(indices.max()) + 1
    buffer = file.read_at(
        (end - start) * dtype.itemsize, base_offset + start * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[indices - start]


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store. Holds no session, so tasks and training loops can use it."""

    folder: str
    id_type: str
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store at an absolute path or URI. Raises if it is missing or incomplete."""
        with open_file(f"{folder}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids using four small reads, or None if it is not stored."""
        digest = xxh64_intdigest(_INT64_STRUCT.pack(doc_id), _FINGERPRINT_SEED)
        fingerprints = np.array([digest], np.uint64).view(np.int64)
        found, entries = self._find(
            int(fingerprints[0]) % self.index_parts, fingerprints
        )
        if not found[0]:
            return None
        with open_file(_shard_path(self.folder, entries["shard"][0])) as file:
            return self._read_ids(
                file, int(entries["offset"][0]), int(entries["n_tokens"][0])
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return (
            spark.read.schema(_CONTENTS_SCHEMA)
            .parquet(f"{self.folder}/contents")
            .select("doc_id")
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch the tokens of each distinct ``doc_id`` via the index, skipping null or unknown ids.

        ``start`` is the document's global token offset, and ``ids`` holds its ``n_tokens`` token
        ids as little-endian unsigned 32-bit integers.
        """
        num_tasks = task_count(keys.sparkSession)
        doc_ids = keys.select(col("doc_id").cast("bigint")).dropna().distinct()
        by_part = _with_index_parts(doc_ids, self.index_parts).repartition(
            num_tasks, "part"
        )
        locations = map_partitions(
            by_part.sortWithinPartitions("part"), self._locate, _LOCATIONS_SCHEMA
        )
        by_chunk = locations.repartition(
            num_tasks, "shard", floor(col("offset") / _IDS_PER_CHUNK)
        )
        return map_partitions(
            by_chunk.sortWithinPartitions("start"),
            self._read_payloads,
            _FETCH_RESULT_SCHEMA,
        )

    def _find(
        self, part: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in an index partition, returning a match mask and their entries."""
        with open_file(_index_path(self.folder, part)) as file:
            [count] = _INT64_STRUCT.unpack(file.read(_INT64_STRUCT.size))
            if not count:
                return np.zeros(len(fingerprints), bool), np.zeros(
                    0, _INDEX_ENTRY_DTYPE
                )
            pilots = _read_items(
                file,
                _INT64_STRUCT.size,
                PILOT_TYPE,
                compute_buckets(fingerprints, count),
            )
            base_offset = _INT64_STRUCT.size + bucket_count(count) * PILOT_TYPE.itemsize
            entries = _read_items(
                file,
                base_offset,
                _INDEX_ENTRY_DTYPE,
                compute_slots(fingerprints, pilots, count),
            )
        found = entries["fingerprint"] == fingerprints
        return found, entries[found]

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for group in _split_by_keys(batch, batch["part"].to_numpy()):
                found, entries = self._find(
                    group["part"][0].as_py(), group["fingerprint"].to_numpy()
                )
                location_columns = (
                    entries[name].astype(np.int64)
                    for name in _INDEX_ENTRY_DTYPE.names[1:]
                )
                yield group["doc_id"].filter(found), *location_columns

    def _read_ids(self, file: BinaryIO, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        file.seek(offset * itemsize)
        return np.frombuffer(file.read(count * itemsize), self.id_type, count)

    def _read_payloads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            output_batch_ids = (
                np.cumsum(batch["n_tokens"].to_numpy()) * 4 // BATCH_BYTES
            )
            for group in _split_by_keys(
                batch, batch["shard"].to_numpy(), output_batch_ids
            ):
                spans = zip(group["offset"].to_pylist(), group["n_tokens"].to_pylist())
                with open_buffered(
                    _shard_path(self.folder, group["shard"][0].as_py())
                ) as file:
                    ids = [
                        self._read_ids(file, *span).astype("<u4").tobytes()
                        for span in spans
                    ]
                yield group["doc_id"], group["start"], group["n_tokens"], ids


def _write_shard(
    folder: str, tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with create_file(_shard_path(folder, shard)) as file:
        for batch in batches:
            ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
            file.write(ids.tobytes())
            yield batch["doc_id"], [shard] * len(batch), tokens_written + offsets[
                :-1
            ], np.diff(offsets)
            tokens_written += len(ids)


def _with_start_offsets(manifest: DataFrame) -> DataFrame:
    """Add each document's global token offset. The running sum is over one row per shard."""
    shard_sizes = manifest.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    joined = manifest.join(
        shard_sizes.select("shard", shard_offset.alias("before")), "shard"
    )
    return joined.withColumn("start", col("before") + col("offset"))


def _write_index_part(
    folder: str, part: pa.RecordBatch, rows: pa.RecordBatch
) -> Columns:
    fingerprints = rows["fingerprint"].to_numpy()
    count = rows.num_rows
    pilots = find_pilots(fingerprints)
    slots = compute_slots(
        fingerprints, pilots[compute_buckets(fingerprints, count)], count
    )
    entries = np.zeros(count, _INDEX_ENTRY_DTYPE)
    for name in _INDEX_ENTRY_DTYPE.names:
        entries[name][slots] = rows[name].to_numpy()
    with create_file(_index_path(folder, part["part"][0].as_py())) as file:
        file.write(_INT64_STRUCT.pack(count) + pilots.tobytes() + entries.tobytes())
    return [[count]]


def _write_index(folder: str, manifest: DataFrame, keys_per_part: int) -> int:
    """Write all index partitions, including empty ones, and return the partition count."""
    spark = manifest.sparkSession
    count = manifest.count()
    num_parts = max(ceil(count / keys_per_part), spark.sparkContext.defaultParallelism)
    entries = _with_index_parts(_with_start_offsets(manifest), num_parts).select(
        "part", *_INDEX_ENTRY_DTYPE.names
    )
    write_part = partial(_write_index_part, folder)
    part_sizes = map_group_pairs(
        spark.range(num_parts).toDF("part"), entries, "part", write_part, "n bigint"
    )
    if (indexed := part_sizes.agg(F.sum("n")).first()[0]) != count:
        raise RuntimeError(f"the index holds {indexed} of {count} documents")
    return num_parts


def write_token_store(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    target: str | None = None,
    keys_per_part: int = 250_000,
) -> TokenStore:
    """Tokenize each full text, append ``end_id`` and write a store to the new folder ``target``.

    Token ids take two bytes if the vocabulary allows, and there is one shard per shuffle partition.
    A null or empty text is encoded as just ``end_id``, and empty input yields an empty store. Rows
    with a null id are dropped, duplicate ids keep their greatest text, and other columns are
    ignored.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    encoder = Encoder(tokenizer.value)
    if not 0 <= end_id < encoder.id_count:
        raise ValueError(f"the end id {end_id} is not in the vocabulary")
    folder = create_output_folder(spark, target, "tokens")

    sorted_texts = (
        prepare_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    locations = map_partitions(
        sorted_texts, partial(_write_shard, folder, tokenizer, end_id), _CONTENTS_SCHEMA
    )
    manifest = save(locations, f"{folder}/contents")
    num_parts = _write_index(folder, manifest, keys_per_part)
    metadata = {"id_type": encoder.id_type.str, "index_parts": num_parts}
    with create_file(f"{folder}/store.json") as file:
        file.write(json.dumps(metadata).encode())
    return TokenStore.open(folder)
