"""Streaming jobs for backup runs and the log entries that agents post about them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from reelkeep.backups.log import (
    ENTRY_COLUMNS,
    INVALID_POST_SCHEMA,
    BackupLog,
    invalid_posts,
    is_valid,
    parse_entries,
    parse_posts,
)
from reelkeep.backups.manifests import filter_valid_runs, is_valid_run, parse_manifests
from reelkeep.functions.text import null_if_empty
from reelkeep.functions.times import elapsed_micros, to_micros, time_bucket
from reelkeep.operators.frames import union_all, value_range
from reelkeep.operators.intervals import count_events_in_window, merge_spans
from reelkeep.operators.joins import lookup_join
from reelkeep.streaming.follower import FileStreamConsumer, persisted
from reelkeep.streaming.merging import ChangeTable
from reelkeep.workspace import materialize

MAX_BACKUP_GAP = timedelta(hours=36)
POST_DEADLINE = timedelta(hours=3)


class BackupLogWriter(FileStreamConsumer):
    """Appends valid posts to a capped backup log and quarantines invalid ones."""

    inputs = ("backup_posts",)
    batch_bytes = None

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        self.log = BackupLog(spark, self.folder)
        self.quarantine = self.table("quarantine", INVALID_POST_SCHEMA)

    def prepare(self, posts: DataFrame) -> DataFrame:
        return parse_posts(posts)

    def absorb(self, batch: DataFrame, label: str) -> None:
        with persisted(batch):
            self.quarantine.append(invalid_posts(batch), label)
            self.log.push(batch.where(is_valid()), "post_id", "post", label)

    def result(self) -> DataFrame:
        entries = parse_entries(self.log.read())
        return entries.select(col("source_id").alias("post_id"), *ENTRY_COLUMNS)


class BackupGapMonitor(FileStreamConsumer):
    """Maintains alerts for stanzas with no valid run for longer than ``MAX_BACKUP_GAP``.

    Runs are merged into intervals separated by long gaps, so the state is about the same size as
    the alerts table.
    """

    inputs = ("backup_runs",)

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        run_type = "struct<started_at:timestamp,run_id:bigint>"
        self.stretches = self.table(
            "stretches",
            f"stanza string, start timestamp, end timestamp, first {run_type}, last {run_type}",
        )
        self.alerts = self.table(
            "alerts",
            "run_id bigint, stanza string, gap_start timestamp, gap_end timestamp, "
            "next_run_id bigint",
        )

    def prepare(self, runs: DataFrame) -> DataFrame:
        # Invalid runs get a null stanza, so they advance the max event time without closing a gap.
        run_struct = struct("started_at", "run_id")
        return runs.select(
            when(is_valid_run(), col("stanza")).alias("stanza"),
            col("started_at").alias("start"),
            col("started_at").alias("end"),
            run_struct.alias("first"),
            run_struct.alias("last"),
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        aggregates = [F.min("first").alias("first"), F.max("last").alias("last")]
        intervals = self.stretches.read().unionByName(batch)
        self.stretches.replace(
            merge_spans(intervals, "stanza", MAX_BACKUP_GAP, aggregates), label
        )
        self.alerts.replace(_find_long_gaps(self.stretches.read()), label)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _find_long_gaps(intervals: DataFrame) -> DataFrame:
    """Return the gap after each interval if it exceeds ``MAX_BACKUP_GAP``.

    A stanza's final gap ends at the latest run across all stanzas, whether valid or not.
    """
    _, max_time_us = value_range(intervals, unix_micros("end"))
    next_run = lead("first").over(Window.partitionBy("stanza").orderBy("start"))
    gaps = intervals.where(col("stanza").isNotNull()).select(
        "last.run_id",
        "stanza",
        col("end").alias("gap_start"),
        coalesce(next_run["started_at"], timestamp_micros(lit(max_time_us))).alias(
            "gap_end"
        ),
        next_run["run_id"].alias("next_run_id"),
    )
    return gaps.where(
        elapsed_micros("gap_start", "gap_end") > to_micros(MAX_BACKUP_GAP)
    )


class RunMatcher(FileStreamConsumer):
    """Counts the matching posts received within ``POST_DEADLINE`` of each valid run's start.

    Runs and posts may arrive in either order with unbounded delay, so both are retained. Each
    batch recounts only the runs that match one of its rows on stanza, label and time range.
    """

    inputs = ("backup_runs", "backup_posts")
    _KEY = ("stanza", "label")

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        self.seen = self.table(
            "seen",
            "is_run boolean, id bigint, stanza string, label string, time timestamp",
        )
        schema = "run_id bigint, stanza string, label string, post_count bigint, first_post_id bigint"
        self.matches = ChangeTable(self.table("matches", schema), ["run_id"])

    def prepare(self, runs: DataFrame, posts: DataFrame) -> DataFrame:
        streams = [
            parse_manifests(filter_valid_runs(runs)).select(
                lit(True), "run_id", *self._KEY, "started_at"
            ),
            parse_posts(posts)
            .where(is_valid() & (col("label") != ""))
            .select(lit(False), "post_id", *self._KEY, "received_at"),
        ]
        return union_all(df.toDF("is_run", "id", *self._KEY, "time") for df in streams)

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.seen.append(batch, label)
        new_events = self.seen.read(label)
        has_label = null_if_empty("label").isNotNull()
        if self.seen.labels() == [label]:
            candidates = new_events.where(has_label).withColumn("recount", lit(True))
        else:
            candidates = self._seen_around(new_events.where(has_label))

        runs = candidates.where("is_run AND recount")
        posts = candidates.where("NOT is_run")
        post_counts = count_events_in_window(runs, posts, self._KEY, POST_DEADLINE)
        updates = union_all([post_counts, new_events.where(~has_label)]).select(
            col("id").alias("run_id"),
            *self._KEY,
            zeroifnull("event_count").alias("post_count"),
            col("first_event").alias("first_post_id"),
        )
        self.matches.upsert(updates, label)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _seen_around(self, new_events: DataFrame) -> DataFrame:
        """Return the runs that new events may affect, flagged ``recount``, and candidate posts."""
        bucket = time_bucket("time", POST_DEADLINE)
        # A post affects runs in its own or the previous bucket; a run's window extends one ahead.
        lookup_buckets = (
            new_events.withColumn("shift", explode(lit([-1, 0, 1])))
            .groupBy(*self._KEY, (bucket + col("shift")).alias("slot"))
            .agg((F.min("shift") <= 0).alias("recount"))
        )
        first, last = value_range(new_events, bucket)
        bounds = [
            timestamp_micros(lit(n * to_micros(POST_DEADLINE)))
            for n in (first - 1, last + 2)
        ]
        in_range = (
            self.seen.read()
            .where(col("time").between(*bounds))
            .withColumn("slot", bucket)
        )
        return materialize(lookup_join(in_range, lookup_buckets, [*self._KEY, "slot"]))


def stream_backup_log(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream posts into a log capped at the latest 500 entries, and return the log."""
    return BackupLogWriter(spark, data_dir, target).run(every)


def stream_backup_gaps(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on every gap of more than 36 hours in which a stanza had no valid run."""
    return BackupGapMonitor(spark, data_dir, target).run(every)


def stream_match_runs_to_posts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each valid run to its posts received within three hours of the run's start."""
    return RunMatcher(spark, data_dir, target).run(every)
