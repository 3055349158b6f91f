"""Read CSV files stored inline as bytes in a table or referenced by ``uri``.

Spark's CSV source reads paths rather than columns, assumes one header for all files and cannot reject an entire file.
Inline content is therefore parsed in Python. A file referenced by URI is never fully loaded into memory: a task streams
it to read the header and detect corruption, and the valid files are then read by Spark's CSV reader, with one scan per
header layout. An uncompressed file that is too large for one task is split across tasks
(:mod:`readingpacks.sources.csv_ranges`). In every case, Spark validates, casts and deduplicates the records.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import BinaryIO
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    nullif,
    regexp_replace,
    size,
    to_json,
    when,
)

from readingpacks.scale.concurrency import shuffle_partitions
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.tasks import flat_map_rows
from readingpacks.sources.csv_lines import parse_lines
from readingpacks.sources.csv_ranges import split_records
from readingpacks.sources.filesystem import Location
from readingpacks.sources.quarantine import rejection

# Maps the author headers in the platform's CSV exports to output column names.
AUTHOR_HEADERS = {
    "authorId": "author_id",
    "authorType": "author_type",
    "authorZipCode": "postcode",
}

MAX_BYTES_PER_TASK = 128 << 20

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_CHUNK_CHARS = 1 << 20

# By default, Spark's CSV reader would treat a lone CR as a line ending and a quoted empty field as null.
_SCAN_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "\uffff",
}
_AUTHOR_SCHEMA = ", ".join(
    f"{name} string" for name in (*AUTHOR_HEADERS.values(), "file_name", "damage")
)
_ANNOTATION_FIELDS = ("theme", "reference", "question_id", "tag", "annotator", "weight")

Opener = Callable[[], BinaryIO]


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and path inside a task. Arrow uses ``s3:`` where Hadoop uses ``s3a:``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open_stream(uri: str) -> BinaryIO:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=_CHUNK_CHARS
    )


def _as_text(raw: BinaryIO, gzipped: bool) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        gzip.GzipFile(fileobj=raw) if gzipped else raw,
        encoding="utf-8-sig",
        newline="\n",
    )


def _detect_corruption(opener: Opener, gzipped: bool) -> str | None:
    """Return the reason a file cannot be fully read, or None. Checking first lets its records be streamed later."""
    with opener() as raw, _as_text(raw, gzipped) as text:
        try:
            while text.read(_CHUNK_CHARS):
                pass
        except UnicodeDecodeError:
            return "not UTF-8"
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return "damaged archive"
    return None


def _iter_records(opener: Opener, gzipped: bool) -> Iterator[list[str | None]]:
    """Yield a file's records, including the header and skipping empty lines. Unquoted empty fields become None."""
    with opener() as raw, _as_text(raw, gzipped) as text:
        yield from parse_lines(text)


def _parse_numbered_records(file_name: str, content: bytes) -> Iterator[tuple]:
    opener = partial(io.BytesIO, content)
    if error := _detect_corruption(opener, gzipped=False):
        yield file_name, None, None, error
        return
    records = _iter_records(opener, gzipped=False)
    next(records, None)
    for record_no, fields in enumerate(records, 1):
        yield file_name, record_no, fields, None


def read_records(files_df: DataFrame) -> DataFrame:
    """Parse uncompressed files into ``fields`` per non-header record. A corrupt file produces one ``damage`` row."""
    schema = "file_name string, record_no bigint, fields array<string>, damage string"
    return flat_map_rows(
        files_df.select("file_name", "content"), _parse_numbered_records, schema
    )


def _split_inline_and_uri_files(
    csv_files: DataFrame, kind: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split files of this kind into those with inline ``content`` and those with only a ``uri``.

    The second result is None if the input has no ``uri`` column.
    """
    files_df = csv_files.filter(col("kind") == kind)
    if "uri" not in files_df.columns:
        return files_df, None
    uri_files_df = files_df.filter(isnull("content")).select("file_name", "uri")
    return files_df.dropna(subset="content"), uri_files_df.repartition(
        shuffle_partitions(files_df.sparkSession), "uri"
    )


def _to_glob_pattern(spark: SparkSession, uri: str) -> str:
    return Location(spark, unquote(uri)).as_pattern()


def _scan(
    spark: SparkSession, uris: Sequence[str], names: Sequence[str], **options: object
) -> DataFrame:
    reader = spark.read.schema(", ".join(f"{name} string" for name in names)).options(
        **_SCAN_OPTIONS, **options
    )
    records_df = reader.csv([_to_glob_pattern(spark, uri) for uri in uris])
    is_empty_line = col(names[0]).eqNullSafe("\r") & isnull(names[1])
    return records_df.filter(~is_empty_line)


def _strip_trailing_cr(col_name: str) -> Column:
    """Strip the CR that a CRLF leaves in a record's last field, since the scan splits lines on LF."""
    return when(col(col_name) != "\r", regexp_replace(col_name, r"\r\z", ""))


def _find_author_columns(opener: Opener) -> tuple[list[int] | None, str | None]:
    """Return the indices of the author columns in a gzipped file, or the reason for rejecting the file."""
    if error := _detect_corruption(opener, gzipped=True):
        return None, error
    header = next(_iter_records(opener, gzipped=True), [])
    if missing := [name for name in AUTHOR_HEADERS if name not in header]:
        return None, f"no column {', '.join(missing)}"
    return [header.index(name) for name in AUTHOR_HEADERS], None


def _parse_authors(file_name: str, content: bytes) -> Iterator[tuple]:
    opener = partial(io.BytesIO, content)
    col_indices, error = _find_author_columns(opener)
    if error:
        yield *[None] * len(AUTHOR_HEADERS), file_name, error
        return
    records = _iter_records(opener, gzipped=True)
    next(records)
    for fields in records:
        yield *(
            (fields[index] or None) if index < len(fields) else None
            for index in col_indices
        ), None, None


def _detect_author_layout(file_name: str, uri: str) -> Iterator[tuple]:
    """Yield a file's author column indices or an error. Requires ``.gz``, as Spark infers compression by extension."""
    yield file_name, uri, *(
        _find_author_columns(partial(_open_stream, uri))
        if uri.endswith(".gz")
        else (None, "not named *.gz")
    )


def _scan_authors(files_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the rejected files, then one scan of just the author columns per layout. Only URIs are collected."""
    inspected_df = checkpoint_and_measure(
        flat_map_rows(
            files_df,
            _detect_author_layout,
            "file_name string, uri string, places array<int>, damage string",
        )
    ).rows
    yield inspected_df.dropna(subset="damage").select("file_name", "damage")
    for col_indices, uris in (
        inspected_df.dropna(subset="places")
        .groupBy("places")
        .agg(collect_list("uri"))
        .collect()
    ):
        names = [f"field{index}" for index in range(max(col_indices) + 2)]
        fields = (
            when(isnull(names[index + 1]), _strip_trailing_cr(names[index])).otherwise(
                col(names[index])
            )
            for index in col_indices
        )
        records_df = _scan(files_df.sparkSession, uris, names)
        yield records_df.select(*(nullif(field, lit("")) for field in fields)).toDF(
            *AUTHOR_HEADERS.values()
        )


def read_authors(csv_files: DataFrame) -> DataFrame:
    """Read the distinct authors from gzipped files of kind ``authors``, matching columns by header name.

    A file that is corrupt or missing a column produces one rejection and no authors.
    """
    inline_files_df, uri_files_df = _split_inline_and_uri_files(csv_files, "authors")
    authors_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        () if uri_files_df is None else _scan_authors(uri_files_df),
        flat_map_rows(
            inline_files_df.select("file_name", "content"),
            _parse_authors,
            _AUTHOR_SCHEMA,
        ),
    )
    return authors_df.distinct().select(
        *AUTHOR_HEADERS.values(), rejection(col("damage"), lit(None), lit(None))
    )


def _inspect_file(file_name: str, uri: str) -> Iterator[tuple]:
    """Check a file's size and integrity. Large files are validated later, by the tasks that read their ranges."""
    filesystem, path = _resolve_uri(uri)
    is_large = filesystem.get_file_info(path).size > MAX_BYTES_PER_TASK
    yield file_name, uri, is_large, (
        None
        if is_large
        else _detect_corruption(partial(_open_stream, uri), gzipped=False)
    )


def _scan_annotations(files_df: DataFrame) -> DataFrame:
    """Read annotation files by URI into rows like those of :func:`read_records`.

    Spark's CSV scan does not number records, and returns a record with the wrong field count as a single field.
    """
    inspected = checkpoint_and_measure(
        flat_map_rows(
            files_df,
            _inspect_file,
            "file_name string, uri string, is_large boolean, damage string",
        )
    )
    result_df = inspected.rows.dropna(subset="damage")
    valid_files = inspected.rows.filter(isnull("damage")).collect()
    if large_file_patterns := [
        _to_glob_pattern(files_df.sparkSession, file.uri)
        for file in valid_files
        if file.is_large
    ]:
        result_df = result_df.unionByName(
            split_records(files_df.sparkSession, large_file_patterns),
            allowMissingColumns=True,
        )
    if uris := [file.uri for file in valid_files if not file.is_large]:
        validation_options = {
            "columnNameOfCorruptRecord": "as_written",
            "columnPruning": False,
        }
        records_df = _scan(
            files_df.sparkSession,
            uris,
            [*_ANNOTATION_FIELDS, "as_written"],
            **validation_options,
        )
        *leading_cols, last_col = _ANNOTATION_FIELDS
        fields = when(
            isnull("as_written"), array(*leading_cols, _strip_trailing_cr(last_col))
        )
        fields = fields.otherwise(array("as_written"))
        scanned_df = records_df.select(
            col("_metadata.file_path").alias("uri"), fields.alias("fields")
        )
        result_df = result_df.unionByName(
            scanned_df.join(inspected.for_join(), "uri", "left"),
            allowMissingColumns=True,
        )
    return result_df.drop("uri", "is_large")


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` if it matches ``pattern``. A cast alone would also accept ``NaN``, ``1d`` and hexadecimal."""
    return when(text.rlike(pattern), text.try_cast(data_type))


def read_annotations(csv_files: DataFrame) -> DataFrame:
    """Read typed records from files of kind ``annotations``. Invalid records are rejected individually."""
    inline_files_df, uri_files_df = _split_inline_and_uri_files(
        csv_files, "annotations"
    )
    records_df = read_records(inline_files_df)
    if uri_files_df is not None:
        records_df = records_df.unionByName(
            _scan_annotations(uri_files_df), allowMissingColumns=True
        )
    return typed_annotations(records_df)


def typed_annotations(records_df: DataFrame) -> DataFrame:
    """Convert rows like those of :func:`read_records` to typed annotations, marking invalid ones as rejections."""
    raw_cols = {
        name: get("fields", index) for index, name in enumerate(_ANNOTATION_FIELDS)
    }
    numeric_cols = {
        "annotator": _parse_number(raw_cols["annotator"], _INTEGER_PATTERN, "bigint"),
        "weight": _parse_number(raw_cols["weight"], _DECIMAL_PATTERN, "double"),
    }
    reason = coalesce(
        "damage",
        when(size("fields") != len(raw_cols), f"not {len(raw_cols)} fields"),
        *(
            when(raw_cols[name].isNotNull() & number.isNull(), f"bad {name}")
            for name, number in numeric_cols.items()
        ),
    )
    return records_df.select(
        *(value.alias(name) for name, value in (raw_cols | numeric_cols).items()),
        rejection(reason, col("record_no"), to_json("fields")),
    )
