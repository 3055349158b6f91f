"""NumPy and Arrow helpers for executor-side processing.

A *ragged* array is a pair of flat ``values`` and ``offsets``, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

from readingpacks.llm.columns import text_or_empty

BYTES_PER_SLICE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each row of a ragged array to raw bytes, which Spark transfers without per-element overhead."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.ravel())],
    )


def from_binary(
    rows: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary Arrow array to a ragged array. The input must not contain nulls."""
    rows = (rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows).cast(
        pa.large_binary()
    )
    _, offset_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(rows) + 1, rows.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ragged ``codes`` that index the distinct words' ``hashes`` and ``lengths``."""

    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_encoded = words.values.dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    codes = dict_encoded.indices.to_numpy()
    lengths = pc.binary_length(dict_encoded.dictionary).to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero((lengths == 0)[codes])
    offsets = words.offsets.to_numpy()
    return TokenizedTexts(
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
        hashes,
        lengths,
    )


def slice_by_size(rows: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices whose ``sizes`` sum to about ``BYTES_PER_SLICE``. Rows are never split."""
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    return (
        rows[start:end]
        for start, end in pairwise(find_run_offsets(starts // BYTES_PER_SLICE))
    )


def align_batches_to_runs(
    batches: Iterable[pa.RecordBatch], position_col: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches into tables of complete runs, and yield each table with its run offsets.

    ``position_col`` holds each row's zero-based position within its run. Out-of-order rows raise ``RuntimeError``.
    """

    def combine_batches(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts)
        positions = table[position_col].to_numpy()
        if positions[0] or (positions[1:] * (np.diff(positions) != 1)).any():
            raise RuntimeError(f"rows did not arrive in the order of {position_col!r}")
        return table, np.append(np.flatnonzero(positions == 0), len(table))

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        run_starts = np.flatnonzero(batch[position_col].to_numpy() == 0)
        if len(run_starts) and (pending or run_starts[-1]):
            yield combine_batches([*pending, batch[: run_starts[-1]]])
            pending = [batch[run_starts[-1] :]]
        else:
            pending.append(batch)
    if pending:
        yield combine_batches(pending)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF over slices of whole texts, so its memory use is independent of the batch size.

    Nulls are passed to ``func`` as empty strings, and invalid UTF-8 as replacement characters.
    """

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_by_size(texts, pc.binary_length(texts)))
            # Python workers are reused across tasks and would otherwise hold this memory through all later stages.
            pa.default_memory_pool().release_unused()

    return apply_to_slices(make_valid_utf8(text_or_empty(text)))
