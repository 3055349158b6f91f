"""Byte-level byte-pair encoding (BPE) and decoding.

Texts are first pre-tokenized into pieces. The distinct pieces in a slice of texts are bucketed by length into padded
matrices of token ids, one row per piece. In each iteration, every row merges its leftmost lowest-ranked pair, found by
a hash table lookup. The row is then compacted, and rows with no remaining merges are removed from the matrix.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from os import PathLike
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from readingpacks.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    apply_text_udf,
    ranges,
    slice_by_size,
    to_binary,
)
from readingpacks.llm.pieces import pretokenize

# Merge time is quadratic in the matrix width, so the rare longer pieces use a heap-based merge instead.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = -1


class MergeRankTable:
    """An open-addressing hash table that maps a pair of adjacent tokens to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        entries = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._bits = (4 * len(entries) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, values = np.array(entries, np.int64).reshape(-1, 2).T
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._bits
        ).view(np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_MERGE`` if the pair cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots]


def merge_rows(tokens: np.ndarray, rank_table: MergeRankTable) -> np.ndarray:
    """Apply all BPE merges to a padded matrix of token ids, and return a padded matrix of the same shape."""
    merged = np.full_like(tokens, _PADDING)
    rows = np.arange(len(tokens))
    # ranks[i, j] is the rank of the pair starting at tokens[i, j]. An extra column keeps j + 1 in bounds.
    tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=_PADDING)
    ranks = np.full_like(tokens, _NO_MERGE)

    def update_ranks(row: np.ndarray, column: np.ndarray) -> None:
        ranks[row, column] = rank_table.rank_of(
            tokens[row, column], tokens[row, column + 1]
        )

    update_ranks(*np.nonzero(tokens[:, 1:] != _PADDING))
    while len(rows):
        pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(rows)), pos]
        is_done = min_rank == _NO_MERGE
        merged[rows[is_done], : tokens.shape[1] - 1] = tokens[is_done, :-1]
        rows, tokens, ranks, pos, min_rank = (
            values[~is_done] for values in (rows, tokens, ranks, pos, min_rank)
        )

        is_prefix = np.arange(tokens.shape[1] - 1) <= pos[:, None]
        tokens, ranks = (
            np.where(is_prefix, values[:, :-1], values[:, 1:])
            for values in (tokens, ranks)
        )
        row_idx = np.arange(len(rows))
        tokens[row_idx, pos], ranks[row_idx, pos] = min_rank, _NO_MERGE
        has_left = pos > 0
        has_right = tokens[row_idx, pos + 1] != _PADDING
        update_ranks(row_idx[has_left], pos[has_left] - 1)
        update_ranks(row_idx[has_right], pos[has_right])
    return merged


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as :func:`merge_rows` to a single piece, using a heap for O(n log n) time."""
    ends = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < len(piece):
            end = ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(len(piece)):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if start < middle < len(piece) and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class Tokenizer:
    """A byte-level BPE tokenizer with no special tokens. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeRankTable(ranks)

    @classmethod
    def from_file(cls, path: str | PathLike) -> Self:
        """Load a rank file with one base64 token and its rank per line. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces, text_offsets = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, starts, lengths = self._encode_pieces(dict_encoded.dictionary)
        starts = starts.take(dict_encoded.indices)
        lengths = lengths.take(dict_encoded.indices)
        offsets = pa.array(lengths_to_offsets(lengths)[text_offsets], pa.int32())
        return pa.ListArray.from_arrays(offsets, ids[ranges(starts, lengths)])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. A null list is treated as empty, and unknown ids become U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, offsets = from_binary(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        return to_binary(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer with each piece's start and token count. A piece's ids start at its byte offset."""
        data, offsets = from_binary(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        ids[starts[in_vocab]], lengths[in_vocab] = vocab_ids[in_vocab], 1

        buckets = np.where(lengths > 1, np.searchsorted(MATRIX_WIDTHS, lengths), -1)
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width), _PADDING, np.int32)
            matrix[np.arange(width) < lengths[rows, None]] = ids[
                ranges(starts[rows], lengths[rows])
            ]
            matrix = merge_rows(matrix, self._pairs)
            lengths[rows] = np.count_nonzero(matrix != _PADDING, axis=1)
            ids[ranges(starts[rows], lengths[rows])] = matrix[matrix != _PADDING]

        if len(long_rows := np.flatnonzero(buckets == len(MATRIX_WIDTHS))):
            ranks = {
                token: rank
                for rank, token in enumerate(
                    self._tokens.to_numpy(zero_copy_only=False)
                )
            }
            for row in long_rows:
                merged = merge_long_piece(pieces[row].as_py(), ranks)
                ids[starts[row] : starts[row] + len(merged)], lengths[row] = (
                    merged,
                    len(merged),
                )
        return ids, starts, lengths


def encode(docs: DataFrame, tokenizer: Tokenizer, *passthrough_cols: str) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id``, the ``passthrough_cols`` and ``token_ids``.

    Null or empty texts produce no tokens. Rows are processed independently, so null and duplicate ids pass through, and
    empty input gives empty output. A very long text is encoded by a single task, in memory proportional to its length.
    """
    return docs.select(
        "doc_id",
        *passthrough_cols,
        apply_text_udf(tokenizer.encode, "array<int>").alias("token_ids"),
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes; see :meth:`Tokenizer.decode`."""

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            yield from map(
                tokenizer.decode, slice_by_size(token_ids, token_ids.value_lengths())
            )

    return encoded.select(
        "doc_id", decode_batches(col("token_ids").cast("array<long>")).alias("decoded")
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and the ``decoded`` bytes.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, the layout that training shards use.
    Edge cases are handled as in :func:`encode`.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = tokenizer.encode(texts)
        packed = to_binary(
            token_ids.values.to_numpy().astype("<u4"),
            token_ids.offsets.to_numpy().astype(np.int64),
        )
        return pa.StructArray.from_arrays(
            [packed, tokenizer.decode(token_ids)], ["packed_ids", "decoded"]
        )

    result_col = apply_text_udf(
        encode_and_decode, "struct<packed_ids binary, decoded binary>"
    )
    return docs.select("doc_id", result_col.alias("both")).select("doc_id", "both.*")
