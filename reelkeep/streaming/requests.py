"""Streaming jobs for requests received by the write service."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from reelkeep.catalog.reading import open_catalog
from reelkeep.functions.times import elapsed_micros, to_micros, time_bucket_start
from reelkeep.operators.differences import difference
from reelkeep.operators.frames import value_range
from reelkeep.operators.intervals import merge_spans
from reelkeep.people.requests import (
    BATCH_ROUTE,
    PEOPLE,
    REJECTED_SCHEMA,
    accepted_writes,
    is_accepted,
    parse_requests,
    rejected_requests,
    winning_writes,
)
from reelkeep.streaming.follower import FileStreamConsumer, persisted
from reelkeep.streaming.merging import ChangeTable, MergedTable

LATENESS_THRESHOLD = timedelta(seconds=600)
SESSION_GAP = timedelta(minutes=30)


class PeopleWriter(FileStreamConsumer):
    """Validates requests and merges the accepted ones into a person table."""

    inputs = ("person_requests",)

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        schema = f"{PEOPLE.schema}, is_upsert boolean, request_id bigint, item_pos int"
        self.people = MergedTable(self.table("people", schema), winning_writes)
        self.quarantine = self.table("quarantine", REJECTED_SCHEMA)

    def seed(self, people: DataFrame) -> PeopleWriter:
        """Write the initial rows unless the table is already initialized."""
        self.people.seed(people)
        return self

    def prepare(self, requests: DataFrame) -> DataFrame:
        return parse_requests(requests)

    def absorb(self, batch: DataFrame, label: str) -> None:
        with persisted(batch):
            self.quarantine.append(rejected_requests(batch), label)
            self.people.merge(accepted_writes(batch), label)

    def result(self) -> DataFrame:
        return self.people.read().select(*PEOPLE.column_names)


class TrafficMonitor(FileStreamConsumer):
    """Counts requests by hour and route, keeping one state row per group."""

    inputs = ("person_requests",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        schema = (
            "hour_start timestamp, route string, requests bigint, accepted bigint, "
            "rejected bigint, item_count bigint, upsert_items bigint, late_requests bigint"
        )
        self.hours = ChangeTable(
            self.table("hourly_traffic", schema), ["hour_start", "route"]
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        hour_start = time_bucket_start(
            coalesce("sent_at", "received_at"), timedelta(hours=1)
        )
        item_count = when(is_accepted(), size("items")).otherwise(0)
        is_late = elapsed_micros("sent_at", "received_at") > to_micros(
            LATENESS_THRESHOLD
        )
        return (
            parse_requests(requests)
            .groupBy(hour_start.alias("hour_start"), "route")
            .agg(
                count("*").alias("requests"),
                count_if(is_accepted()).alias("accepted"),
                count_if(~is_accepted()).alias("rejected"),
                F.sum(item_count).alias("item_count"),
                F.sum(when(col("is_upsert"), item_count).otherwise(0)).alias(
                    "upsert_items"
                ),
                count_if(is_late).alias("late_requests"),
            )
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        with persisted(batch):
            # Force evaluation so the state store is updated even if the write is skipped.
            batch.count()
            self.hours.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.hours.read()


class SessionTracker(FileStreamConsumer):
    """Sessionizes requests by client. A late request may merge two existing sessions."""

    inputs = ("person_requests",)
    _KEY = ("client_id", "start")

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        schema = (
            "client_id bigint, start timestamp, end timestamp, "
            "requests bigint, batch_requests bigint"
        )
        self.sessions = ChangeTable(self.table("sessions", schema), self._KEY)

    def prepare(self, requests: DataFrame) -> DataFrame:
        event_time = coalesce("sent_at", "received_at")
        return requests.where(col("client_id").isNotNull()).select(
            "client_id",
            event_time.alias("start"),
            event_time.alias("end"),
            lit(1).cast("bigint").alias("requests"),
            (col("route") == BATCH_ROUTE).cast("bigint").alias("batch_requests"),
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        aggregates = [
            F.sum(name).alias(name) for name in ("requests", "batch_requests")
        ]
        existing = (
            self.sessions.read()
            if self.sessions.is_new()
            else self._within_reach(batch)
        )
        merged = merge_spans(
            existing.unionByName(batch), "client_id", SESSION_GAP, aggregates
        )
        self.sessions.apply(difference(existing, merged, self._KEY), label)

    def result(self) -> DataFrame:
        return self.sessions.read().withColumnsRenamed(
            {"start": "session_start", "end": "session_end"}
        )

    def _within_reach(self, batch: DataFrame) -> DataFrame:
        """Return sessions for the batch's clients, excluding any that ended too early to merge."""
        min_start_us, _ = value_range(batch, unix_micros("start"))
        cutoff = timestamp_micros(lit(min_start_us - to_micros(SESSION_GAP)))
        # Safe to push down: a session's end only grows until a merge leaves a null-end tombstone.
        is_candidate = col("end").isNull() | (col("end") >= cutoff)
        return self.sessions.read(
            only=batch.select("client_id").distinct(), where=is_candidate
        )


def stream_person_requests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Stream write requests into the person table, and return the updated table.

    The table is seeded from ``catalog_dir`` if set, or from the name feed in ``data_dir``.
    """
    people = open_catalog(spark, catalog_dir or data_dir).read(PEOPLE.name)
    return PeopleWriter(spark, data_dir, target).seed(people).run(every)


def stream_request_traffic(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count requests, rejections, items and late arrivals by event-time hour and route."""
    return TrafficMonitor(spark, data_dir, target).run(every)


def stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each client's requests into sessions that end after 30 minutes of inactivity."""
    return SessionTracker(spark, data_dir, target).run(every)
