"""Split CSV files of any size into numbered records, with one task per byte range.

Spark's CSV reader processes a multiline file in a single task. This module splits such files at line endings anyway.
A range then starts either at a record boundary or inside a quoted field, so the first pass summarizes both cases.
Chaining the summaries resolves each range's actual quote state and first record number. Only records that span range
boundaries are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from io import BytesIO
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, substring_index

from readingpacks.scale.joins import broadcast_if_small
from readingpacks.scale.lineage import checkpoint, stage_to_parquet
from readingpacks.scale.tasks import map_batches, flat_map_rows
from readingpacks.sources.byte_ranges import (
    RANGE_FIELDS,
    RangeKey,
    group_by_file,
    file_key,
    ranges,
    reassemble_parts,
    scan_ranges,
    get_range_state,
)
from readingpacks.sources.csv_lines import EMPTY_LINES, ends_in_quotes, parse_lines

# Size limit for reassembled records, since an unclosed quote turns the rest of a file into a single record.
MAX_RECORD_BYTES = 256 << 20

_LINE_END = b"\n"
_SUMMARY_SCHEMA = f"{RANGE_FIELDS}, is_utf8 boolean, n_records array<long>, ends_in_quotes array<boolean>"
_RECORD_SCHEMA = "file long, record_no long, fields array<string>"


class _ParserState(NamedTuple):
    """The quote state and record number at a range boundary. The header is record 0."""

    in_quotes: bool
    record_no: int


def _is_utf8(buffer: bytes) -> bool:
    try:
        buffer.decode()
    except UnicodeDecodeError:
        return False
    return True


def _advance_state(buffer: bytes, state: _ParserState) -> _ParserState:
    in_quotes, record_no = state
    for line in BytesIO(buffer):
        in_quotes = ends_in_quotes(line, in_quotes)
        record_no += not in_quotes and line not in EMPTY_LINES
    return _ParserState(in_quotes, record_no)


def _summarize_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each range's completed record count and final quote state, starting both outside and inside quotes."""
    for key, buffers in ranges(batches, _LINE_END):
        is_utf8, end_states = True, [_ParserState(False, 0), _ParserState(True, 0)]
        for buffer in buffers:
            is_utf8, end_states = is_utf8 and _is_utf8(buffer), [
                _advance_state(buffer, state) for state in end_states
            ]
        yield *key, is_utf8, [state.record_no for state in end_states], [
            state.in_quotes for state in end_states
        ]


def _resolve_range_states(
    summaries: list,
) -> Iterator[tuple[RangeKey, _ParserState | None]]:
    """Yield the initial parser state of each range in a file, or None for every range if the file is not UTF-8."""
    is_utf8 = all(summary.is_utf8 for summary in summaries)
    in_quotes = False
    record_no = 0
    for summary in summaries:
        yield summary[:4], _ParserState(in_quotes, record_no) if is_utf8 else None
        in_quotes, record_no = (
            summary.ends_in_quotes[in_quotes],
            record_no + summary.n_records[in_quotes],
        )


def _fields(lines: Iterable[bytes]) -> list[str | None]:
    return next(parse_lines(map(bytes.decode, lines)))


def _split_range(
    buffers: Iterable[bytes], state: _ParserState
) -> Iterator[tuple[int, list | None, bytes | None]]:
    """Yield each record's number with its parsed fields, or with its raw fragment if it is only partly in the range."""
    (in_quotes, record_no), is_continuation, lines = state, state.in_quotes, []
    for line in chain.from_iterable(map(BytesIO, buffers)):
        if in_quotes or line not in EMPTY_LINES:
            lines.append(line)
            if not (in_quotes := ends_in_quotes(line, in_quotes)):
                yield (
                    (record_no, None, b"".join(lines))
                    if is_continuation
                    else (record_no, _fields(lines), None)
                )
                record_no = record_no + 1
                is_continuation = False
                lines = []
    if lines:
        yield record_no, None, b"".join(lines)


def _parse_ranges(
    batches: Iterable[pa.RecordBatch], states: dict[RangeKey, tuple | None]
) -> Iterator[tuple]:
    for key, buffers in ranges(batches, _LINE_END):
        if state := get_range_state(key, states):
            for record_no, fields, text in _split_range(buffers, _ParserState(*state)):
                yield key[0], record_no, fields, key[1], text


def _parse_spanning_record(
    file: int, record_no: int, text: bytes | None
) -> Iterator[tuple]:
    yield (
        (file, record_no, None, "too long")
        if text is None
        else (file, record_no, _fields(BytesIO(text)), None)
    )


def split_records(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return ``file_name``, ``record_no`` and ``fields`` for each non-header record in the files under these paths.

    A non-UTF-8 file, or a record too long to reassemble, instead produces one row with the error in ``damage``. Range
    size is limited by ``spark.sql.files.maxPartitionBytes``; if that is below ``MAX_RECORD_BYTES``, the result does not
    depend on how files are split. A missing trailing newline is treated as present.
    """
    lines_df = scan_ranges(spark, patterns, _LINE_END)
    summaries_df = checkpoint(map_batches(lines_df, _summarize_ranges, _SUMMARY_SCHEMA))
    states = (
        pair
        for _, file_summaries in group_by_file(summaries_df)
        for pair in _resolve_range_states(file_summaries)
    )
    broadcast_states = spark.sparkContext.broadcast(
        {key: state and tuple(state) for key, state in states}
    )
    parts_df = map_batches(
        lines_df,
        lambda batches: _parse_ranges(batches, broadcast_states.value),
        f"{_RECORD_SCHEMA}, start long, text binary",
    )
    parts_df = stage_to_parquet(parts_df.filter(col("record_no") > 0))

    reassembled_df = reassemble_parts(
        parts_df.dropna(subset="text"), ["file", "record_no"], MAX_RECORD_BYTES
    )
    records_df = flat_map_rows(
        reassembled_df, _parse_spanning_record, f"{_RECORD_SCHEMA}, damage string"
    )
    complete_df = parts_df.filter(isnull("text")).select("file", "record_no", "fields")
    corrupt_df = (
        summaries_df.filter(~col("is_utf8"))
        .select("file", lit("not UTF-8").alias("damage"))
        .distinct()
    )
    for df in (complete_df, corrupt_df):
        records_df = records_df.unionByName(df, allowMissingColumns=True)

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )
    file_names_df = broadcast_if_small(
        files_df.select(file_key(), substring_index("path", "/", -1).alias("file_name"))
    )
    return records_df.join(file_names_df, "file").select(
        "file_name", "record_no", "fields", "damage"
    )
