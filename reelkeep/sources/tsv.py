"""Read and write TSV feeds with a header row, resolving columns by name.

Fields never contain tabs or line breaks, so files can be split across tasks. Spark's CSV reader
is not used because none of its quote settings matches the feeds, where ``"Pilot" cut`` parses as
``Pilot cut`` and an unclosed quote is literal text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote as decode_uri

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    regexp_extract,
    replace,
    split,
    when,
)

from reelkeep.functions.numbers import integer
from reelkeep.functions.text import null_if_empty
from reelkeep.operators.frames import compute_once, union_all
from reelkeep.operators.ordered import number_blocks
from reelkeep.sources.files import Files
from reelkeep.specs import FeedSpec
from reelkeep.workspace import materialize, create_report_df, run_concurrently

_QUOTED_FIELD_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)\z'

# Characters that must be escaped in staged fields. "%" comes first to avoid double encoding.
_PERCENT_CODES = {
    "%": "%25",
    "\t": "%09",
    "\n": "%0A",
    "\r": "%0D",
    '"': "%22",
    "\0": "%00",
}


class FeedHeaderError(ValueError):
    """Raised when a file's header is missing a required feed column."""


def unquote(field: Column) -> Column:
    """Remove a field's leading and closing quotes, and unescape doubled quotes between them."""
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    unquoted = concat(content, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2))
    return when(
        field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN), unquoted
    ).otherwise(field)


def quote(field: Column) -> Column:
    """Quote and escape a field if it contains a quote, a tab or a line break."""
    escaped = replace(field, lit('"'), lit('""'))
    quoted = concat(lit('"'), escaped, lit('"'))
    return when(field.rlike(r'["\t\r\n]'), quoted).otherwise(field)


def _substitute(field: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, field)


def _percent_encode(field: Column) -> Column:
    encoded = _substitute(field, list(_PERCENT_CODES.items()))
    return when(field.rlike(f"[{''.join(_PERCENT_CODES)}]"), encoded).otherwise(field)


def _percent_decode(field: Column) -> Column:
    replacements = [(code, char) for char, code in reversed(_PERCENT_CODES.items())]
    return when(field.contains("%"), _substitute(field, replacements)).otherwise(field)


def read_tsv(
    spark: SparkSession,
    path: str | list[str],
    feed: FeedSpec,
    staged: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Read a feed from files, a directory or a glob, resolving columns from each file's header.

    Blank lines, repeated headers, unknown columns and extra fields are ignored. Missing or empty
    fields and absent optional columns become null. If the files have a ``line_no`` column, the
    read fails on any value that is not an integer. Otherwise, ``line_no`` is generated in order
    of file name and position within the file.

    Set ``staged`` to read files written by ``stage_tsv``. Set ``reused`` to materialize the result
    so that multiple jobs parse it only once. Gzip input is always materialized.
    """
    files = sorted(decode_uri(uri) for uri in spark.read.text(path).inputFiles())
    # Staged files are numerous and share one header, so only check the first.
    files_by_header = _group_by_header(spark, files[:1] if staged else files, feed)
    if not files_by_header:
        return create_report_df(spark, [], feed.schema)
    lines_by_header = {
        header: _read_lines(
            spark, path if len(files_by_header) == 1 else group_files, header
        )
        for header, group_files in files_by_header.items()
    }
    has_line_no = all("line_no" in _header_names(header) for header in files_by_header)
    is_unsplittable = any(file.endswith(".gz") for file in files)
    if is_unsplittable:
        lines_by_header = _number_and_repartition(lines_by_header)
    df = union_all(
        _parse(lines, header, feed, staged) for header, lines in lines_by_header.items()
    )
    if not has_line_no and not is_unsplittable:
        df = number_blocks(df, ["_file", "_split"], "_number")
    parse_error = raise_error(
        concat(lit("a line without a readable line_no is in "), "_file")
    )
    line_no = coalesce("line_no", parse_error) if has_line_no else col("_number")
    df = df.select(line_no.alias("line_no"), *feed.fields)
    return materialize(df) if is_unsplittable or reused else df


def stream_tsv_paths(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return a stream with the ``path`` of each new file, to be read with ``read_tsv``.

    Lines cannot be streamed individually because parsing them requires their file's header.
    """
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return spark.readStream.load(path, "binaryFile", file_schema, **options).select(
        "path"
    )


def _header_names(header: str) -> list[str]:
    return [name.strip('"') for name in header.split("\t")]


def _group_by_header(
    spark: SparkSession, files: list[str], feed: FeedSpec
) -> dict[str, list[str]]:
    """Group files by header, validating each header before any data rows are read."""
    files_by_header = defaultdict(list)
    for file, line in run_concurrently(spark, Files(spark).first_line, files).items():
        if line is None:
            continue
        header = line.removeprefix("\ufeff")
        present_or_optional = {*_header_names(header), *feed.optional}
        if missing_columns := [
            name for name in feed.header if name not in present_or_optional
        ]:
            raise FeedHeaderError(
                f"the header of {file} lacks {', '.join(missing_columns)}"
            )
        files_by_header[header].append(file)
    return files_by_header


def _read_lines(spark: SparkSession, path: str | list[str], header: str) -> DataFrame:
    lines = spark.read.text(path).where(~col("value").isin("", header))
    return lines.select(
        "value",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
    )


def _number_and_repartition(lines: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Number and repartition raw lines to move parsing off the task that decompresses a file."""
    tagged = union_all(
        df.withColumn("_header", lit(header)) for header, df in lines.items()
    )
    numbered = number_blocks(tagged, ["_file", "_split"], "_number").repartition(
        "_number"
    )
    return {header: numbered.where(col("_header") == header) for header in lines}


def _parse(lines: DataFrame, header: str, feed: FeedSpec, staged: bool) -> DataFrame:
    column_indexes = {name: index for index, name in enumerate(_header_names(header))}
    decode = _percent_decode if staged else unquote

    def extract_field(name: str) -> Column:
        if name not in column_indexes:
            return lit(None).cast("string")
        return null_if_empty(decode(get("_fields", column_indexes[name])))

    return compute_once(lines, "_fields", split("value", "\t")).select(
        *lines.drop("value").columns,
        integer(extract_field("line_no")).alias("line_no"),
        *[extract_field(name).alias(name.lower()) for name in feed.header],
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write string columns as UTF-8 TSV files with headers, using the same rules as ``quote``."""
    df.write.csv(
        path,
        sep="\t",
        header=True,
        lineSep="\n",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def stage_tsv(df: DataFrame, path: str, feed: FeedSpec) -> None:
    """Write a feed to staging files, preserving its line order and field contents.

    Special characters such as tabs and line breaks are percent-encoded, and ``line_no`` is written
    as a separate column.
    """
    encoded_columns = [
        _percent_encode(col(name.lower())).alias(name) for name in feed.header
    ]
    write_tsv(df.select("line_no", *encoded_columns), path)
