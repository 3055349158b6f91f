"""Split JSON export files of any size into values, using one task per byte range.

Spark's text reader splits files at closing braces, so a range never starts inside an escape sequence or a multi-byte
character. It can still start inside a string and at any nesting depth, which cannot be inferred from the range alone.
The first pass therefore summarizes each range for both cases, starting inside and outside a string. Accumulating
these summaries gives the parser state at the start of every range. The second pass uses that state to split the ranges
at top-level delimiters. Only the first and last fragments of each range are shuffled.

A file contains either a single array, whose elements are the values, or a sequence of objects. It is *corrupt* unless
it is strict JSON throughout. Values before the first error are still split correctly and can be salvaged.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    when,
)

from readingpacks.scale.joins import broadcast_if_small
from readingpacks.scale.lineage import stage_to_parquet
from readingpacks.scale.ranking import exclusive_running_sum
from readingpacks.scale.tasks import map_batches, flat_map_rows
from readingpacks.sources.byte_ranges import (
    RANGE_FIELDS,
    RangeKey,
    group_by_file,
    ranges,
    reassemble_parts,
    scan_ranges,
    get_range_state,
)
from readingpacks.sources.filesystem import Location
from readingpacks.sources.json_values import parse

# Spark limits a single value to 2 GB, and parsing needs room for a copy. Longer values are treated as corrupt.
MAX_VALUE_BYTES = 1 << 30

_WHITE_SPACE = b" \t\r\n"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_BRACE = b"}"
_RANGE_KEYS = ["file", "start"]
_SUMMARY_SCHEMA = f"{RANGE_FIELDS}, n_bytes long, first_byte binary, flips boolean, deepens_outside long, deepens_inside long"
_FRAGMENT_SCHEMA = "file long, start long, is_array boolean, number long, text binary, ending string, verdict string"


class SplitResult(NamedTuple):
    """The result of splitting a set of files, each identified by its :func:`file_key`.

    Attributes:
        values: ``file``, 1-based ``place`` and ``payload`` of each value in the valid files. Each array element is
            wrapped in a single-element array, so that it parses exactly as it would in the original array.
        sound: keys of the valid files.
        damage: error message for each corrupt file. Zero-byte files are omitted entirely.
    """

    values: DataFrame
    sound: set[int]
    damage: dict[int, str]


class _RangeState(NamedTuple):
    """The parser state at the start of a range, and whether its trailing brace was added by the reader."""

    is_array: bool
    in_string: bool
    depth: int
    has_false_end: bool


def _signs(
    buffer: bytes, in_string: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Scan a buffer for brackets, braces and commas.

    Return their positions, their depth deltas, a mask of those inside strings, and whether the buffer ends in a string.
    """
    data = np.frombuffer(
        buffer.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    deltas = np.zeros(256, np.int64)
    is_delimiter = np.zeros(256, bool)
    deltas[list(b"[{")], deltas[list(b"]}")], is_delimiter[list(b"[{,}]")] = 1, -1, True
    quote_positions = np.flatnonzero(data == ord('"'))
    positions = np.flatnonzero(is_delimiter[data])
    is_quoted = (np.searchsorted(quote_positions, positions) + in_string) % 2 == 1
    return (
        positions,
        deltas[data[positions]],
        is_quoted,
        (len(quote_positions) + in_string) % 2 == 1,
    )


def _summarize_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Summarize each range's quote parity and its net depth change when starting outside or inside a string."""
    for key, buffers in ranges(batches, _BRACE):
        n_bytes = 0
        first_byte = b""
        quote_parity = False
        delta_outside = 0
        delta_inside = 0
        for buffer in buffers:
            _, deltas, is_quoted, quote_parity = _signs(buffer, quote_parity)
            n_bytes = n_bytes + len(buffer)
            first_byte = first_byte or buffer.lstrip(_WHITE_SPACE)[:1]
            delta_outside = delta_outside + int(deltas[~is_quoted].sum())
            delta_inside = delta_inside + int(deltas[is_quoted].sum())
        yield *key, n_bytes, first_byte, quote_parity, delta_outside, delta_inside


def _resolve_range_states(
    summaries: list, salvage: bool
) -> dict[RangeKey, _RangeState]:
    """Compute the initial state of each range in a file. Raise ``ValueError`` if the second pass should be skipped."""
    # The reader drops the BOM and does not report whether a brace followed the last record. Infer it from the file size.
    extra_bytes = sum(summary.n_bytes for summary in summaries) - summaries[0].file_size
    if (extra_bytes := extra_bytes + len(_BYTE_ORDER_MARK) * (extra_bytes < 0)) not in (
        0,
        1,
    ):
        raise ValueError("compressed, or changed while it was read")
    states = {}
    is_array = summaries[0].first_byte == b"["
    in_string = False
    depth = 0
    for summary in summaries:
        states[summary[:4]] = _RangeState(
            is_array, in_string, depth, summary is summaries[-1] and extra_bytes == 1
        )
        depth += summary.deepens_inside if in_string else summary.deepens_outside
        in_string ^= summary.flips
    if (in_string or depth + extra_bytes) and not salvage:
        raise ValueError("cut off, or with unbalanced quotes or brackets")
    return states


def _drop_last_byte(buffers: Iterator[bytes]) -> Iterator[bytes]:
    previous = next(buffers)
    for buffer in buffers:
        yield previous
        previous = buffer
    yield previous[:-1]


def _split_range(
    buffers: Iterator[bytes], state: _RangeState
) -> Iterator[tuple[bytes, str]]:
    """Yield each fragment of a range with its terminating delimiter. The last fragment continues in the next range."""
    is_array, in_string, depth, has_extra_brace = state
    pending: list[bytes] = []
    for buffer in _drop_last_byte(buffers) if has_extra_brace else buffers:
        positions, deltas, is_quoted, in_string = _signs(buffer, in_string)
        positions = positions[~is_quoted]
        deltas = deltas[~is_quoted]
        depths = depth + np.cumsum(deltas)
        is_split_point = (depths == 0) & (deltas < 0) | (depths == 1) & (
            deltas >= 0
        ) & is_array
        start, depth = 0, depth + int(deltas.sum())
        for pos in positions[is_split_point].tolist():
            yield b"".join(
                [*pending, buffer[start : pos if is_array else pos + 1]]
            ), chr(buffer[pos])
            pending, start = [], pos + 1
        pending.append(buffer[start:])
    yield b"".join(pending), ""


def _classify_fragment(text: bytes | None) -> str:
    if text is None:
        return "too long"
    if not text.strip(_WHITE_SPACE):
        return "blank"
    try:
        parse(text.decode(errors="replace"))
    except ValueError:
        return "malformed"
    return "value"


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], states: dict[RangeKey, tuple | None]
) -> Iterator[tuple]:
    """Yield each range's numbered fragments. The first and last may be incomplete, so they are not classified yet."""
    for key, buffers in ranges(batches, _BRACE):
        if raw_state := get_range_state(key, states):
            state = _RangeState(*raw_state)
            for number, (text, delimiter) in enumerate(_split_range(buffers, state)):
                yield *key[:2], state.is_array, number, text, delimiter, (
                    _classify_fragment(text) if number and delimiter else None
                )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Renumber fragments across each file and merge those sharing a number, which span range boundaries."""
    split_counts = fragments.groupBy(*_RANGE_KEYS).agg(F.max("number").alias("n_cuts"))
    offsets = broadcast_if_small(
        split_counts.select(
            *_RANGE_KEYS,
            exclusive_running_sum("n_cuts", ["file"], ["start"]).alias("offset"),
        )
    )
    numbered = fragments.join(offsets, _RANGE_KEYS).withColumn(
        "number", col("offset") + col("number")
    )

    keys = ["file", "is_array", "number"]
    reassembled = reassemble_parts(
        numbered.filter(isnull("verdict")),
        keys,
        MAX_VALUE_BYTES,
        F.max("ending").alias("ending"),
    )
    classified = flat_map_rows(
        reassembled.select(*keys, "ending", "text"),
        lambda *row: [(*row, _classify_fragment(row[-1]))],
        "file long, is_array boolean, number long, ending string, text binary, verdict string",
    )
    return (
        numbered.filter(isnotnull("verdict"))
        .select(*classified.columns)
        .union(stage_to_parquet(classified))
    )


def _find_file_errors(fragments: DataFrame) -> DataFrame:
    """Return each ``file`` with its error (``fault``), if any, and the exclusive ``end`` of its usable fragments.

    A valid file ends with a blank fragment. An array also has one before its opening bracket and, if empty, one
    between its brackets. All other fragments are values. In an array, every value but the last ends at a comma.
    """
    number = col("number")
    delimiter = col("ending")
    status = col("verdict")
    is_empty_array = (number == 1) & (delimiter == "]") & (status == "blank")
    expected = when(delimiter.isin("", "[") | is_empty_array, "blank").otherwise(
        "value"
    )
    is_closed_at_end = F.min(when(delimiter == "]", number)).eqNullSafe(
        F.max(number) - 1
    )
    is_single_array = is_closed_at_end & (count_if(delimiter.isin("[", "}")) == 1)
    first_invalid = F.min(
        when(status != expected, number + (~col("is_array")).cast("int"))
    )
    error = (
        when(F.max(number) == 0, "no JSON value")
        .when(col("is_array") & ~is_single_array, "not one array")
        .when(
            bool_or(status == "too long"),
            f"a value has more than {MAX_VALUE_BYTES} bytes",
        )
        .otherwise(concat(lit("malformed at value "), first_invalid))
    )
    is_invalid = (status != expected) & (status != "value")
    closes_array = col("is_array") & delimiter.isin("]", "}")
    end = coalesce(
        F.min(when(is_invalid, number).when(closes_array, number + 1)),
        F.max(number) + 1,
    )
    return (
        fragments.groupBy("file", "is_array")
        .agg(error.alias("fault"), end.alias("end"))
        .drop("is_array")
    )


def split_exports(
    location: Location, file_filter: Column | None = None, salvage: bool = False
) -> SplitResult:
    """Split the uncompressed UTF-8 files at or under ``location`` into JSON values.

    ``file_filter`` is an optional predicate on ``_metadata``. ``spark.sql.files.maxPartitionBytes`` controls the range
    size but does not affect the result. With ``salvage``, values before a corrupt file's first error are also returned.
    """
    spark = location.spark
    records = scan_ranges(spark, [location.as_pattern()], _BRACE, file_filter)

    states, file_errors = {}, {}
    for file, summaries in group_by_file(
        map_batches(records, _summarize_ranges, _SUMMARY_SCHEMA)
    ):
        try:
            states |= _resolve_range_states(summaries, salvage)
        except ValueError as error:
            states |= dict.fromkeys(summary[:4] for summary in summaries)
            file_errors[file] = str(error)

    # Use plain tuples: broadcasts pickle classes by reference, and executors may not have this package installed.
    broadcast_states = spark.sparkContext.broadcast(
        {key: state and tuple(state) for key, state in states.items()}
    )
    fragments = _merge_fragments(
        stage_to_parquet(
            map_batches(
                records,
                lambda batches: _extract_fragments(batches, broadcast_states.value),
                _FRAGMENT_SCHEMA,
            )
        )
    )
    validation_df = broadcast_if_small(_find_file_errors(fragments))
    validation_results = dict(validation_df.select("file", "fault").collect())
    text = make_valid_utf8(col("text").cast("string"))
    usable = fragments.join(
        validation_df.filter(isnull("fault") | lit(salvage)), "file"
    )
    values = usable.filter(
        (col("verdict") == "value") & (col("number") < col("end"))
    ).select(
        "file",
        (col("number") + (~col("is_array")).cast("int")).alias("place"),
        when(col("is_array"), concat(lit("["), text, lit("]")))
        .otherwise(text)
        .alias("payload"),
    )
    file_errors |= {file: error for file, error in validation_results.items() if error}
    return SplitResult(
        values, validation_results.keys() - file_errors.keys(), file_errors
    )
