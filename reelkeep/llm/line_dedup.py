"""Remove repeated runs of lines from a corpus using only DataFrame functions.

Every window of consecutive lines is hashed. The first occurrence of a window, ordered by document
id and then position, is kept, and the lines covered by later occurrences are removed. Overlapping
windows merge into one span, so a long repeated block is removed in full.

Only hashes are grouped, with map-side partial aggregation, so even a window shared by a third of
the corpus does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelkeep.llm.corpus import deduplicate_by_id
from reelkeep.operators.frames import compute_once
from reelkeep.operators.joins import lookup_join
from reelkeep.workspace import materialize

_SPANS_TYPE = "array<struct<first_line: int, end_line: int>>"


def _split_lines(text: Column) -> Column:
    return split(text.cast("string"), "\n")


def _span(first: Column, end: Column) -> Column:
    return struct(first.alias("first_line"), end.alias("end_line"))


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return each window's 128-bit hash, as ``high`` and ``low``, and its line range."""

    def hash_line(line: Column, line_number: Column) -> Column:
        halves = [xxhash64(lit(half), line).alias(half) for half in ("high", "low")]
        return when(line.rlike(r"\S"), struct(line_number.alias("number"), *halves))

    def hash_window(first: Column, index: Column) -> Column:
        lines = [
            first,
            *(col("lines")[index + offset] for offset in range(1, window_size)),
        ]
        return struct(
            *(
                xxhash64(*(line[half] for line in lines)).alias(half)
                for half in ("high", "low")
            ),
            first["number"].alias("first_line"),
            (lines[-1]["number"] + 1).alias("end_line"),
        )

    non_blank_lines = array_compact(transform(_split_lines(col("text")), hash_line))
    window_starts = F.slice(
        "lines", 1, greatest(size("lines") - window_size + 1, lit(0))
    )
    df = compute_once(documents.select("doc_id", "text"), "lines", non_blank_lines)
    return df.select("doc_id", inline(transform(window_starts, hash_window)))


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end_line"] < right["first_line"], lit(True))

    start_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    end_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(start_spans["first_line"], end_spans["end_line"], _span)


def _find_repeated_spans(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the merged duplicate spans as ``removed``, for each ``doc_id`` that has any."""
    if window_size < 1:
        raise ValueError("a window must hold at least one line")
    windows = materialize(_hash_line_windows(documents, window_size))
    position = struct("doc_id", "first_line")
    repeated = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("earliest"), count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    duplicates = lookup_join(windows, repeated, ["high", "low"]).where(
        position != col("earliest")
    )
    spans = sort_array(collect_list(struct("first_line", "end_line")))
    spans_by_doc = duplicates.groupBy("doc_id").agg(spans.alias("spans"))
    return spans_by_doc.select("doc_id", _merged(col("spans")).alias("removed"))


def _remove_repeated_spans(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the columns of ``dedupe_lines``, plus the original document in the ``row`` struct."""
    documents = deduplicate_by_id(documents)
    df = documents.select("doc_id", struct("*").alias("row"))
    df = df.join(_find_repeated_spans(documents, window_size), "doc_id", "left")
    df = compute_once(df, "lines", _split_lines(col("row.text")))
    lines, removed = col("lines"), col("removed")

    def get_lines_before_span(index: Column) -> Column:
        first = coalesce(get(removed, index - 1)["end_line"], lit(0))
        end = coalesce(get(removed, index)["first_line"], size(lines))
        return F.slice(lines, first + 1, end - first)

    def add_span_length(total: Column, span: Column) -> Column:
        return total + span["end_line"] - span["first_line"]

    remaining_lines = flatten(
        transform(sequence(lit(0), size(removed)), get_lines_before_span)
    )
    text = when(removed.isNull(), col("row.text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    return df.select(
        "doc_id",
        coalesce(array_size(lines), lit(0)).alias("n_lines"),
        coalesce(aggregate(removed, lit(0), add_span_length), lit(0)).alias(
            "n_removed"
        ),
        coalesce(removed, array().cast(_SPANS_TYPE)).alias("removed"),
        text.alias("text"),
        "row",
    )


def dedupe_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Return ``n_lines``, ``n_removed``, ``removed`` spans and remaining ``text`` per ``doc_id``.

    Lines are split on line feeds and compared exactly. Blank lines are skipped when building
    windows, and are removed only inside a span. Spans are zero-based and exclude ``end_line``.
    Duplicates are detected on the original input, including within one document of any length.

    Text with fewer lines than a window is unchanged, as is null text, which has zero lines. Empty
    input returns no rows. Rows with a null id are dropped, duplicate ids keep the greatest text,
    and other columns are ignored.
    """
    return _remove_repeated_spans(documents, window).drop("row")


def drop_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Return the documents with text deduplicated as in ``dedupe_lines``, keeping all columns.

    Documents reduced to only blank lines are dropped. Those already blank or null are kept.
    """
    df = _remove_repeated_spans(documents, window)
    df = compute_once(df, "shortened", col("row").withField("text", col("text")))
    should_keep = (col("n_removed") == 0) | col("shortened.text").rlike(r"\S")
    return df.where(should_keep).select("shortened.*")
