"""Storage for table metadata, such as load counts and snapshot sizes."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelkeep.sources.files import Files
from reelkeep.workspace import create_report_df


class Ledger:
    """An append-only metadata log with one small JSON file per labeled entry.

    Entries are immutable and written atomically. Writing or fetching one runs no Spark job.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._files = Files(spark)

    def labels(self) -> list[str]:
        """Return all entry labels in sorted order."""
        return [name.removesuffix(".json") for name in self._files.names(self._path)]

    def has(self, label: str) -> bool:
        """Return whether an entry with this label exists."""
        return self._files.exists(self._file(label))

    def record(self, label: str, rows: Iterable[dict[str, Any]]) -> None:
        """Write a new entry. Fails if the label already exists."""
        line = json.dumps(list(rows), default=datetime.isoformat)
        self._files.write_line(self._file(label), line)

    def entry(self, label: str) -> list[dict[str, Any]]:
        """Return the rows of one entry."""
        return json.loads(self._files.first_line(self._file(label)))

    def read(self) -> DataFrame:
        """Read the rows of all entries as a DataFrame."""
        if not self._files.exists(self._path):
            return create_report_df(self._spark, [], self._schema)
        return self._spark.read.json(self._path, self._schema, mode="FAILFAST")

    def _file(self, label: str) -> str:
        return f"{self._path}/{label}.json"
