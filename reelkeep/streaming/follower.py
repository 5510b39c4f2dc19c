"""Base class for streaming jobs, providing file sources, checkpointing and idempotent batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkeep.sources.inputs import read_input_stream
from reelkeep.sources.tables import StoredTable
from reelkeep.workspace import output_folder, temporary_steps


@contextmanager
def persisted(batch: DataFrame) -> Iterator[None]:
    """Persist a batch within the context to avoid recomputing it for multiple writes."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class FileStreamConsumer(ABC):
    """Processes new files in a data directory and maintains tables under ``target``.

    A checkpoint under ``target`` tracks processed files, so a restart resumes where it left off.
    Spark may replay a batch after a failure. To stay idempotent, every write carries the batch's
    label, and stored tables skip labels that are already committed.
    """

    inputs: tuple[str, ...]
    output_mode = "append"
    # Approximate batch size for processing a backlog, oldest file first. File age may not match
    # row order, so streams that depend on row order set this to None.
    batch_bytes: int | None = 256 * 1024**3

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = output_folder(spark, target, "stream")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into one stream whose batches are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables. Labels sort in batch order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def watch(self, name: str, **options: object) -> DataFrame:
        """Return a streaming DataFrame for the named input."""
        return read_input_stream(self.spark, self.data_dir, name, **options)

    def table(self, name: str, schema: str) -> StoredTable:
        """Return a stored table in this stream's output directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. ``processingTime="1 minute"``."""
        # By default, Spark ignores files more than a week older than the newest one.
        options = {"maxFileAge": "36500d"}
        if self.batch_bytes:
            options["maxBytesPerTrigger"] = str(self.batch_bytes)
        return (
            self.prepare(*[self.watch(name, **options) for name in self.inputs])
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, every: str | None = None) -> DataFrame:
        """Process available files and return the result, or keep running at interval ``every``."""
        query = (
            self.start(processingTime=every) if every else self.start(availableNow=True)
        )
        query.awaitTermination()
        return self.result()

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_steps(self.spark):
            self.absorb(batch, f"batch-{batch_id:012d}")
