"""Operators on time intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)

from reelkeep.functions.times import elapsed_micros, to_micros, time_bucket
from reelkeep.operators.frames import union_all
from reelkeep.operators.ordered import WindowAggregate, OrderedGroups


def merge_spans(
    spans: DataFrame, key: str, max_gap: timedelta, aggregations: Sequence[Column]
) -> DataFrame:
    """Merge each key's ``start`` to ``end`` spans that are at most ``max_gap`` apart.

    ``aggregations`` aggregate the other columns under their original names, and must give the same
    result when reapplied to partial results. Spans that start in the same ``max_gap``-sized time
    bucket are pre-aggregated before the shuffle, so a key's window holds one row per bucket
    regardless of how many rows the key has.
    """
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *aggregations,
    ]
    buckets = spans.groupBy(key, time_bucket("start", max_gap)).agg(*agg_exprs)
    window = Window.partitionBy(key).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "_opens", elapsed_micros(max_previous_end, "start") > to_micros(max_gap)
    )
    with_span_ids = flagged.withColumn("_span", count_if("_opens").over(window))
    return with_span_ids.groupBy(key, "_span").agg(*agg_exprs).drop("_span")


def count_events_in_window(
    probes: DataFrame, events: DataFrame, key: Sequence[str], duration: timedelta
) -> DataFrame:
    """Add ``event_count`` and ``first_event`` (lowest id) for the ``duration`` after each probe.

    Both inputs need non-null ``key`` columns, a unique ``id`` and a ``time``. Window bounds are
    inclusive. Probes are not joined to their events, which would be quadratic on a hot key.
    Instead, each window covers the tail of one fixed time bucket and the head of the next. With
    the events of both buckets sorted by offset, two running aggregates cover all of a bucket's
    probes.
    """
    bucket = time_bucket("time", duration)
    row_type = col("_side")
    # At equal offsets the probe sorts between the two event types, making both bounds inclusive.
    next_bucket_event, probe, same_bucket_event = range(3)
    bucketed = union_all(
        [
            events.withColumns({"_slot": bucket - 1, "_side": lit(next_bucket_event)}),
            probes.withColumns({"_slot": bucket, "_side": lit(probe)}),
            events.withColumns({"_slot": bucket, "_side": lit(same_bucket_event)}),
        ]
    ).withColumn("_offset", pmod(unix_micros("time"), lit(to_micros(duration))))

    aggregated = OrderedGroups.of(
        bucketed, [*key, "_slot"], ["_offset", "_side", "id"]
    ).fold(
        _head_count=WindowAggregate("sum", (row_type == next_bucket_event).cast("int")),
        _head_first=WindowAggregate(
            "min", when(row_type == next_bucket_event, col("id"))
        ),
        _tail_count=WindowAggregate(
            "sum", (row_type == same_bucket_event).cast("int"), over="after"
        ),
        _tail_first=WindowAggregate(
            "min", when(row_type == same_bucket_event, col("id")), over="after"
        ),
    )
    event_count = zeroifnull("_head_count") + zeroifnull("_tail_count")
    return aggregated.rows.where(row_type == probe).select(
        *probes.columns,
        event_count.alias("event_count"),
        least("_head_first", "_tail_first").alias("first_event"),
    )
