"""Read a directory of delivered files into the raw tables used by the load jobs.

The directory may contain ``registers/``, ``authors/``, ``annotations/``, ``listings/`` and ``exports/``. A file's
modification time is used as its export or fetch time. Each small file is read in full by a single task. ``*.jsonl``
exports and large JSON files are split across tasks, while large CSV files are left in place and streamed at load
time. Spark does not list zero-byte files, so they are not reported.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, make_valid_utf8, row_number, substring_index

from readingpacks.scale.joins import broadcast_if_small
from readingpacks.scale.ranking import exclusive_running_sum
from readingpacks.scale.tasks import map_partitions, flat_map_rows
from readingpacks.sources.byte_ranges import file_key
from readingpacks.sources.exports import split_json_values
from readingpacks.sources.filesystem import Location
from readingpacks.sources.json_ranges import MAX_VALUE_BYTES, split_exports
from readingpacks.sources.schemas import INPUT_SCHEMAS

MAX_BYTES_READ_WHOLE = 32 << 20

_LINES_SUFFIX = ".jsonl"


def _files(folder: Location) -> DataFrame:
    """Return all files under ``folder``, with ``file_no`` and the cumulative ``bytes_before`` assigned oldest first.

    The unpartitioned window sorts only the file listing, which Spark already holds on one node, not the contents.
    """
    files = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.path)
    )
    order_cols = ["modificationTime", "path"]
    listing = files.select(
        "path",
        substring_index("path", "/", -1).alias("file_name"),
        row_number().over(Window.orderBy(*order_cols)).cast("long").alias("file_no"),
        exclusive_running_sum("length", [], order_cols).alias("bytes_before"),
    )
    return files.select("*", col("_metadata.file_path").alias("uri"), file_key()).join(
        broadcast_if_small(listing), "path"
    )


def _parse_file_records(
    bytes_before: int, file_name: str, exported_at: datetime, content: bytes
) -> Iterator[tuple]:
    values = split_json_values(content.decode("utf-8-sig", errors="replace"))
    for record_no, payload in enumerate(values, bytes_before + 1):
        yield record_no, file_name, exported_at, payload


def _number_lines(lines: Iterator[tuple]) -> Iterator[tuple]:
    for (uri, block_start), block in groupby(lines, itemgetter(0, 1)):
        for number, (_, _, line) in enumerate(block, block_start + 1):
            yield uri, number, line


def _is_large_json(path_col: str, n_bytes: str) -> Column:
    return ~col(path_col).endswith(_LINES_SUFFIX) & (
        col(n_bytes) > MAX_BYTES_READ_WHOLE
    )


def _read_large_export_records(folder: Location, files: DataFrame) -> DataFrame:
    """Read large JSON exports by byte range, falling back to a full read to recover records from corrupt files.

    Corrupt files that are too large for the fallback require ``salvage_export``.
    """
    values, _, file_errors = split_exports(
        folder, _is_large_json("_metadata.file_path", "_metadata.file_size")
    )
    source_cols = ["file_name", "modificationTime"]
    listing = broadcast_if_small(
        files.select("file", "path", "length", "bytes_before", *source_cols)
    )
    records = values.join(listing, "file").select(
        col("bytes_before") + col("place"), *source_cols, "payload"
    )
    corrupt_files = listing.filter(col("file").isin(list(file_errors)))
    is_too_large = col("length") > MAX_VALUE_BYTES
    records = records.union(
        corrupt_files.filter(is_too_large).select(
            col("bytes_before") + 1, *source_cols, lit(None)
        )
    )
    if paths := [
        Location(folder.spark, file.path).as_pattern()
        for file in corrupt_files.filter(~is_too_large).collect()
    ]:
        contents = (
            folder.spark.read.format("binaryFile").load(paths).select("path", "content")
        )
        fallback_files = contents.join(listing, "path").select(
            "bytes_before", *source_cols, "content"
        )
        records = records.union(
            flat_map_rows(
                fallback_files, _parse_file_records, INPUT_SCHEMAS["export_records"]
            )
        )
    return records


def _read_export_records(folder: Location) -> DataFrame:
    """Read all export files into raw records.

    Record numbers start from each file's or block's byte offset, so they are unique and ordered without a shuffle.
    """
    files = _files(folder)
    source_cols = ["file_name", "modificationTime"]
    small_files = files.filter(
        ~col("path").endswith(_LINES_SUFFIX) & (col("length") <= MAX_BYTES_READ_WHOLE)
    )
    small_contents = small_files.select("bytes_before", *source_cols, "content")
    large_files = files.filter(_is_large_json("path", "length"))
    lines = (
        folder.spark.read.text(
            folder.path, pathGlobFilter=f"*{_LINES_SUFFIX}", recursiveFileLookup=True
        )
        .filter(col("value") != "")
        .select("_metadata.file_path", "_metadata.file_block_start", "value")
    )
    jsonl_records = (
        map_partitions(
            lines, _number_lines, "uri string, number bigint, payload string"
        )
        .join(
            broadcast_if_small(files.select("uri", "bytes_before", *source_cols)), "uri"
        )
        .select(col("bytes_before") + col("number"), *source_cols, "payload")
    )
    records = flat_map_rows(
        small_contents, _parse_file_records, INPUT_SCHEMAS["export_records"]
    ).union(jsonl_records)
    return (
        records
        if large_files.isEmpty()
        else records.union(_read_large_export_records(folder, large_files))
    )


def csv_files(deliveries: Location, in_place: bool = False) -> DataFrame | None:
    """Return the delivered CSV files with their ``uri``, or None if neither CSV directory exists.

    ``content`` is populated only for small files, and only when ``in_place`` is False.
    """
    if not (
        kinds := [
            kind for kind in ("authors", "annotations") if (deliveries / kind).exists()
        ]
    ):
        return None
    base_id = col("file_no") * len(kinds)
    files_per_kind = (
        _files(deliveries / kind).withColumns(
            {"kind": lit(kind), "file_id": base_id + index}
        )
        for index, kind in enumerate(kinds)
    )
    files = reduce(DataFrame.union, files_per_kind)
    include_content = lit(not in_place) & (col("length") <= MAX_BYTES_READ_WHOLE)
    return files.filter(include_content).union(
        files.filter(~include_content).withColumn("content", lit(None))
    )


def read_raw_tables(deliveries: Location) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and DataFrame of each raw table that has source files in ``deliveries``."""
    if (registers := deliveries / "registers").exists():
        yield "registry_files", _files(registers)
    if (csv_df := csv_files(deliveries)) is not None:
        yield "csv_files", csv_df
    if (listings := deliveries / "listings").exists():
        html = make_valid_utf8(col("content").cast("string"))
        pages = _files(listings).select("file_no", "uri", "modificationTime", html)
        yield "listing_pages", pages.toDF("page_id", "url", "fetched_at", "html")
    if (exports := deliveries / "exports").exists():
        yield "export_records", _read_export_records(exports)
