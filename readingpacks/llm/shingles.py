"""Build each document's set of word shingles, ordered by ascending document frequency.

The corpus is hash-partitioned into chunks. Each chunk pre-aggregates its shingle counts and sends them to the shard
that owns each shingle; the shard sums the counts and returns a one-byte frequency bucket per shingle. This avoids
skew: a passage in a third of all documents costs a shard only one entry per chunk. Shingles are shuffled as packed
arrays rather than rows.

A shingle is a 56-bit hash. A *token* adds the frequency bucket in the high byte, so tokens sort rarest first.
Shingles that occur in only one document would sort before all others and cannot match, so they are only counted.
"""

from fractions import Fraction
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, shiftright, xxhash64
from xxhash import xxh3_128_digest

from readingpacks.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    ranges,
    find_run_offsets,
    mix64,
    split_words,
    to_binary,
)
from readingpacks.llm.columns import text_or_empty
from readingpacks.llm.rows import estimate_corpus_bytes
from readingpacks.scale.concurrency import shuffle_partitions

MIN_BYTES_PER_CHUNK = 128 << 10
MAX_BYTES_PER_CHUNK = 4 << 20
CHUNKS_PER_SHARD = 2

_HASH_BITS = 56
_RARITY_PER_DOUBLING = 4
_LOW_32_BITS_MASK = 0xFFFFFFFF
_SETS_SCHEMA = "doc_id long, size long, digest binary, anchor long, commonness double, prefix array<long>, tokens binary"
_DETAILS_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "anchor": pa.int64(),
        "commonness": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
)


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array.

    A text with at least one but fewer than ``n_words`` words produces a single shingle.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that its shingles do not extend into the next one.
    starts = lengths_to_offsets(lengths + n_words)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[ranges(starts[:-1], lengths)] = words.hashes.take(words.codes)
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n_words):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes ^= padded[shift : shift + len(window_hashes)]

    n_shingles = np.maximum(lengths - n_words + 1, lengths > 0)
    hashes = (
        mix64(window_hashes[ranges(starts[:-1], n_shingles)]) >> 64 - _HASH_BITS
    ).view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
    )
    return np.delete(hashes, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def _shingle_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to a shard id (high bits) and a 32-bit key. Rare collisions only overestimate frequency."""
    return hashes % (n_shards << 32)


def _count_chunk_shingles(chunk: pa.Table, n_words: int, n_shards: int) -> pa.Table:
    hashes, _ = shingle_hashes(chunk["text"].combine_chunks(), n_words)
    keys = np.sort(_shingle_keys(hashes, n_shards))
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    shard_offsets = find_run_offsets(keys >> 32)
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(shard_offsets) - 1),
            "shard": keys[shard_offsets[:-1]] >> 32,
            "names": to_binary(keys.astype(np.uint32), shard_offsets),
            "counts": to_binary(counts.astype(np.uint32), shard_offsets),
        }
    )


def _compute_frequency_buckets(shard: pa.Table) -> pa.Table:
    """Return each chunk's frequency buckets in key order: 0 for one document, plus 4 per doubling of the count."""
    keys, offsets = from_binary(shard["names"], np.uint32)
    sorted_entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    sort_indices = sorted_entries & _LOW_32_BITS_MASK
    run_offsets = find_run_offsets(sorted_entries >> 32)
    doc_freqs = np.diff(
        lengths_to_offsets(from_binary(shard["counts"], np.uint32)[0][sort_indices])[
            run_offsets
        ]
    )
    freq_buckets = np.empty(len(keys), np.uint8)
    key_buckets = (
        (_RARITY_PER_DOUBLING * np.log2(doc_freqs, dtype=np.float32))
        .clip(max=127)
        .astype(np.uint8)
    )
    freq_buckets[sort_indices] = np.repeat(key_buckets, np.diff(run_offsets))
    return shard.select(["chunk", "shard"]).append_column(
        "rarities", to_binary(freq_buckets, offsets)
    )


def may_have_min_doc_frequency(token_col: str, min_doc_freq: int) -> Column:
    """Check whether a token's frequency bucket allows a document frequency of at least ``min_doc_freq``."""
    return shiftright(token_col, _HASH_BITS) >= int(
        _RARITY_PER_DOUBLING * log2(min_doc_freq)
    )


def _sort_shingles_by_frequency(
    chunk: pa.Table, answers: pa.Table, n_words: int, n_shards: int, threshold: Fraction
) -> pa.Table:
    hashes, offsets = shingle_hashes(chunk["text"].combine_chunks(), n_words)
    key_indices = np.unique(_shingle_keys(hashes, n_shards), return_inverse=True)[1]
    freq_buckets = from_binary(answers.sort_by("shard")["rarities"])[0][key_indices]
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(freq_buckets > 0)[offsets])
    # Prefix filtering: similar sets share at least k shingles, so one of those must come before the last k - 1.
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = (n_shared - min_overlaps + 1) * (sizes > 0)

    details = [None] * len(sizes)
    for row in np.flatnonzero(prefix_lengths > 0):
        shingles = hashes[offsets[row] : offsets[row + 1]]
        buckets = freq_buckets[offsets[row] : offsets[row + 1]]
        tokens = np.sort(
            (buckets.astype(np.int64) << _HASH_BITS | shingles)[buckets > 0]
        )
        anchor = shingles[np.argmax(buckets > 0)]
        details[row] = (
            xxh3_128_digest(shingles),
            anchor,
            buckets.mean(),
            tokens[: prefix_lengths[row]],
            tokens.tobytes(),
        )
    columns = dict(zip(_DETAILS_TYPE.names, pa.array(details, _DETAILS_TYPE).flatten()))
    return pa.table({"doc_id": chunk["doc_id"], "size": sizes, **columns})


def build_frequency_ordered_sets(
    docs: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ``doc_id`` and shingle set ``size`` of each row.

    Sets with enough shared shingles to reach ``threshold`` also get:

    - ``tokens``: the sorted, packed shared tokens, and ``prefix``: the leading tokens used for prefix filtering;
    - ``digest``: a hash of the whole set, equal for identical sets;
    - ``anchor``: the minimum hash among the shared shingles, usually equal for similar sets;
    - ``commonness``: the mean frequency bucket, highest for the most representative of a group of near duplicates.
    """
    n_bytes = estimate_corpus_bytes(docs)
    target_parallelism = min(
        2 * shuffle_partitions(docs.sparkSession), n_bytes // MIN_BYTES_PER_CHUNK
    )
    n_chunks = max(ceil(n_bytes / MAX_BYTES_PER_CHUNK), target_parallelism, 1)
    n_shards = ceil(n_chunks / CHUNKS_PER_SHARD)

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    # Both consumers of the chunks reuse one shuffle, and recomputing the shingles is cheaper than persisting them.
    chunks = texts.withColumn(
        "chunk", pmod(xxhash64("doc_id", "text"), lit(n_chunks))
    ).groupBy("chunk")
    counts = chunks.applyInArrow(
        lambda chunk: _count_chunk_shingles(chunk, n_words, n_shards),
        "chunk long, shard long, names binary, counts binary",
    )
    buckets = counts.groupBy("shard").applyInArrow(
        _compute_frequency_buckets, "chunk long, shard long, rarities binary"
    )
    return chunks.cogroup(buckets.groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_buckets: _sort_shingles_by_frequency(
            chunk, chunk_buckets, n_words, n_shards, threshold
        ),
        _SETS_SCHEMA,
    )
