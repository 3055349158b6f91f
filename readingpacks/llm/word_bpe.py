"""Byte-pair encoding via a table of the corpus's distinct words, and decoding via a join with the vocabulary.

A vocabulary that discards whitespace encodes words independently, so BPE merges need to run only once per word. The
distinct-word table grows with the corpus, so it is sharded by word hash and never broadcast. The corpus is
partitioned into chunks, and each chunk sends each of its distinct words to that word's shard. The shard encodes each
distinct word once and returns the token ids, which the chunk joins back to its texts by position.

This limits skew: even the most frequent word adds only one entry per chunk to its shard. Texts, words and ids are all
shuffled as packed, compressed binary.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from math import ceil
from os import PathLike
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from readingpacks.llm.arrays import (
    lengths_to_offsets,
    apply_text_udf,
    ranges,
    find_run_offsets,
    slice_by_size,
)
from readingpacks.llm.rows import estimate_corpus_bytes
from readingpacks.scale.concurrency import shuffle_partitions

MIN_BYTES_PER_CHUNK = 1 << 20
MAX_BYTES_PER_CHUNK = 8 << 20
CHUNKS_PER_SHARD = 2
# The pieces are broadcast, so their count is capped. Published vocabularies are at most a quarter of this size.
MAX_PIECES = 1 << 20
# Approximate memory used by one token id and its piece during the join.
_BYTES_PER_TOKEN = 16

UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"


class WordVocabulary:
    """A BPE vocabulary in the tokenizers library's JSON format that treats whitespace only as a word separator.

    Attributes:
        pieces: lookup table from ``token_id`` to ``piece``, including special tokens.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spaced_ids, a_ids, b_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (" a \t\nb ", "a", "b")
        )
        if spaced_ids != a_ids + b_ids or tokenizer.decoder is not None:
            raise ValueError(
                "the vocabulary must drop white space, and have no decoder of its own"
            )
        piece_to_id = tokenizer.get_vocab()
        if len(piece_to_id) > MAX_PIECES:
            raise ValueError(f"a vocabulary may have up to {MAX_PIECES} pieces")
        self.definition = tokenizer.to_str()
        self.pieces = pa.record_batch(
            {"token_id": list(piece_to_id.values()), "piece": list(piece_to_id)}
        )
        # In a packed shard response, each word is terminated by a sentinel: the largest token id plus one.
        sentinel = max(piece_to_id.values()) + 1
        self.word_end = np.min_scalar_type(sentinel).type(sentinel)

    @classmethod
    def from_file(cls, path: str | PathLike) -> Self:
        """Load a vocabulary from a file. The file does not need to be available on executors."""
        return cls(Path(path).read_text(encoding="utf-8"))


class _ChunkWords:
    """A chunk's dictionary-encoded words: ragged ``codes`` index into ``distinct``, which is sorted by ``shards``."""

    def __init__(self, chunk: pa.Table, n_shards: int) -> None:
        decompress = zstandard.ZstdDecompressor().decompress
        words = pc.ascii_split_whitespace(
            pa.array(map(decompress, chunk["packed"].to_pylist()), pa.string())
        )
        encoded = words.values.dictionary_encode()
        hashes = map(
            xxh3_64_intdigest,
            encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False),
        )
        shards = (
            np.fromiter(hashes, np.uint64, len(encoded.dictionary)) % n_shards
        ).astype(np.int64)
        word_order = pc.sort_indices(encoded.dictionary).to_numpy()
        order = word_order[
            np.argsort(
                shards[word_order].astype(np.min_scalar_type(n_shards)), kind="stable"
            )
        ]
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        self.codes = inverse_order.take(encoded.indices.to_numpy())
        self.offsets = words.offsets.to_numpy()
        self.distinct = encoded.dictionary.view(pa.binary()).take(order)
        self.shards = shards[order]


def _split_words(chunk: pa.Table, n_shards: int) -> _ChunkWords:
    """Split a chunk into words and release unused memory, or the worker would retain several times the chunk's size."""
    words = _ChunkWords(chunk, n_shards)
    pa.default_memory_pool().release_unused()
    return words


def _compress_rows(rows: pa.Array) -> pa.Array:
    return pa.array(
        map(
            zstandard.ZstdCompressor().compress,
            rows.cast(pa.large_binary()).to_pylist(),
        ),
        pa.binary(),
    )


def _build_shard_requests(chunk: pa.Table, n_shards: int) -> pa.Table:
    """Group the chunk's distinct words into one request per shard."""
    words = _split_words(chunk, n_shards)
    shard_offsets = find_run_offsets(words.shards)
    payloads = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(shard_offsets, pa.int32()), words.distinct),
        b" ",
    )
    chunk_ids = pa.repeat(chunk["chunk"][0], len(payloads))
    return pa.table(
        {
            "chunk": chunk_ids,
            "shard": words.shards[shard_offsets[:-1]],
            "words": _compress_rows(payloads),
        }
    )


def _encode_shard_requests(
    requests: Iterator[pa.RecordBatch], definition: str, word_end: np.integer
) -> Iterator[pa.RecordBatch]:
    """Encode one shard's requests batch by batch, keeping only its part of the distinct-word table in memory."""
    tokenizer = Tokenizer.from_str(definition)
    decompress = zstandard.ZstdDecompressor().decompress
    # Disable the library's word cache: it outlives its tokenizer, so a worker would leak one per shard processed.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)

    @cache
    def encode_word(word: bytes) -> bytes:
        ids = tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array([*ids, word_end], word_end.dtype).tobytes()

    for batch in requests:
        packed_ids = (
            b"".join(map(encode_word, decompress(words).split(b" ")))
            for words in batch["words"].to_pylist()
        )
        yield batch.drop_columns("words").append_column(
            "ids", _compress_rows(pa.array(packed_ids, pa.binary()))
        )


def _assemble_token_ids(
    chunk: pa.Table, answers: pa.Table, n_shards: int, word_end: np.integer
) -> pa.Table:
    """Build each text's token ids by looking up its words by position in the shard responses (``answers``)."""
    words = _split_words(chunk, n_shards)
    decompress = zstandard.ZstdDecompressor().decompress
    ids = np.frombuffer(
        b"".join(map(decompress, answers.sort_by("shard")["ids"].to_pylist())),
        word_end.dtype,
    )
    ends = np.flatnonzero(ids == word_end)
    lengths = np.diff(ends, prepend=-1) - 1
    starts = ends - lengths
    codes_per_text = [words.codes[start:end] for start, end in pairwise(words.offsets)]
    offsets = lengths_to_offsets([lengths[codes].sum() for codes in codes_per_text])
    token_ids = np.empty(offsets[-1], np.int32)
    for codes, (start, end) in zip(codes_per_text, pairwise(offsets)):
        token_ids[start:end] = ids[ranges(starts[codes], lengths[codes])]
    token_id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_ids)
    return pa.table({"doc_id": chunk["doc_id"], "token_ids": token_id_lists})


def encode(docs: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching the tokenizers library's output for the full text.

    Special tokens are not added, but any that appear literally in a text are encoded. Null, empty and blank texts
    produce no tokens, and invalid UTF-8 is read as replacement characters. Rows are encoded independently, so null
    and duplicate ids pass through, and empty input produces empty output. Very long texts are never truncated; they
    only increase the size of their chunk.
    """
    spark = docs.sparkSession
    n_bytes = estimate_corpus_bytes(docs)
    target_parallelism = min(shuffle_partitions(spark), n_bytes // MIN_BYTES_PER_CHUNK)
    n_chunks = max(ceil(n_bytes / MAX_BYTES_PER_CHUNK), target_parallelism, 1)
    n_shards = ceil(n_chunks / CHUNKS_PER_SHARD)
    definition = spark.sparkContext.broadcast(vocabulary.definition)
    word_end = vocabulary.word_end

    def encode_shard(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard_requests(requests, definition.value, word_end)

    chunk_id = pmod(xxhash64("doc_id", "text"), lit(n_chunks))
    # Both consumers of the chunks reuse one shuffle, and splitting twice is cheaper than materializing the words.
    chunks = docs.select(
        "doc_id",
        chunk_id.alias("chunk"),
        apply_text_udf(_compress_rows, "binary").alias("packed"),
    )
    by_chunk = chunks.groupBy("chunk")
    requests = by_chunk.applyInArrow(
        lambda chunk: _build_shard_requests(chunk, n_shards),
        "chunk long, shard long, words binary",
    )
    responses = requests.groupBy("shard").applyInArrow(
        encode_shard, "chunk long, shard long, ids binary"
    )
    return by_chunk.cogroup(responses.groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_responses: _assemble_token_ids(
            chunk, chunk_responses, n_shards, word_end
        ),
        f"doc_id {dict(chunks.dtypes)['doc_id']}, token_ids array<int>",
    )


def _decode_token_ids(token_ids: pa.ListArray, pieces: pa.RecordBatch) -> pa.Array:
    """Decode ids with a left hash join to ``pieces``. Order is preserved, so each list's pieces stay contiguous."""
    piece_indices = pc.index_in(
        token_ids.flatten().cast(pa.int64()), pieces["token_id"]
    )
    joined = pieces["piece"].take(piece_indices).fill_null(UNKNOWN_PIECE)
    offsets = pa.array(
        lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
        pa.int32(),
    )
    return pc.binary_join(pa.ListArray.from_arrays(offsets, joined), " ")


def _decode_in_slices(
    batches: Iterator[pa.ListArray], pieces: pa.RecordBatch
) -> Iterator[pa.Array]:
    """Decode a few texts at a time, so memory for the join and its result does not grow with the batch size."""
    for token_ids in batches:
        sizes = pc.multiply(
            token_ids.value_lengths().cast(pa.int64()), _BYTES_PER_TOKEN
        )
        yield from (
            _decode_token_ids(batch_slice, pieces)
            for batch_slice in slice_by_size(token_ids, sizes)
        )
        pa.default_memory_pool().release_unused()


def decode(encoded: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """Replace ``token_ids`` with a ``decoded`` column containing their pieces joined by spaces.

    The output matches the tokenizers library, so special tokens and end-of-word markers are kept. A null or empty id
    list decodes to an empty string, and a null or unknown id to ``UNKNOWN_PIECE``. An existing ``decoded`` column is
    overwritten and other columns pass through. Empty input produces empty output.

    The piece table is broadcast and joined to whole columns of ids, which avoids exploding or shuffling tokens.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decode_in_slices(batches, pieces.value)

    return encoded.withColumn("decoded", decode_udf("token_ids")).drop("token_ids")
