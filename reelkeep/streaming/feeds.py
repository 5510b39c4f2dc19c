"""Incrementally load a feed into the catalog as its files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkeep.catalog.loader import Loader, load_tables
from reelkeep.catalog.tables import TABLES
from reelkeep.sources.inputs import FEEDS, require_input
from reelkeep.sources.namespace import Namespace
from reelkeep.sources.tsv import read_tsv, stream_tsv_paths
from reelkeep.streaming.follower import FileStreamConsumer


class FeedLoader(FileStreamConsumer):
    """Loads each batch of a table's feed into all of that feed's tables, using bulk load rules."""

    batch_bytes = None

    def __init__(self, namespace: Namespace, data_dir: str, table: str) -> None:
        self._namespace = namespace
        self._table = namespace.table(table)
        self._feed = FEEDS[TABLES[table].feed]
        self._source = require_input(namespace.spark, data_dir, self._feed.name)
        self.inputs = (self._feed.name,)
        target = f"{namespace.location}/streams/{self._feed.name}"
        super().__init__(namespace.spark, data_dir, target)

    def watch(self, name: str, **options: object) -> DataFrame:
        if self._source.format == "tsv":
            return stream_tsv_paths(self.spark, self._source.pattern, **options)
        return super().watch(name, **options)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def absorb(self, batch: DataFrame, label: str) -> None:
        if self._source.format == "tsv":
            batch = read_tsv(
                self.spark, [row.path for row in batch.collect()], self._feed
            )
        # The first batch is the full backlog. Later batches are small relative to the table.
        loader = Loader(self._namespace, small_deliveries=not self._table.is_new())
        loader.load({self._feed.name: batch}, label=f"{self._feed.name}-{label}")

    def result(self) -> DataFrame:
        return self._table.read(extra="line_no bigint")


def stream_load_principals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream credit files, validate them against stored titles and people, and insert new keys."""
    namespace = load_tables(spark, data_dir, TABLES["principals"].parents, target)
    return FeedLoader(namespace, data_dir, "principals").run(every)
