"""Batch BM25 search that computes partial scores shared between queries (items) only once.

Items are processed in blocks of bounded size. A single corpus scan records each document's length and its frequencies
for the block's terms, from which Spark derives the corpus statistics. Term sets shared between items are mined into a
DAG (:mod:`readingpacks.llm.shared_sums`). Each task fills one accumulator per node and document, combines them along
the DAG, and emits its top-k documents per item. Only per-term counts and these few candidates are shuffled, so neither
a term that occurs in every document nor a large group of duplicates creates a hot key.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    size,
    xxhash64,
)

from readingpacks.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_row_indices,
    find_run_offsets,
    slice_by_size,
    to_binary,
)
from readingpacks.llm.columns import text_or_empty
from readingpacks.llm.rows import estimate_corpus_bytes, deduplicate_by_key
from readingpacks.llm.shared_sums import SharingDag
from readingpacks.scale.lineage import ScratchSpace, empty_dataframe, stage_to_parquet
from readingpacks.scale.ranking import top_n_per_group

N_RESULTS = 10
# Each block's items are collected to the driver and their DAG is broadcast, so this limits the size of both.
ITEM_BYTES_PER_BLOCK = 1 << 20
ACCUMULATOR_CELLS = 1 << 22

# BM25 parameters as fixed-point integers: k1 in tenths and b in hundredths.
SATURATION, LENGTH_SHARE = 8, 75

_HITS_SCHEMA = "item_id long, rank int, doc_id long, score long"
_NO_ID = np.iinfo(np.int64).max


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a ragged array of terms: runs of ASCII alphanumeric or non-ASCII bytes, with A-Z lowercased."""
    all_bytes = (bytes([byte]) for byte in range(256))
    translation_table = np.frombuffer(
        b"".join(
            char.lower() if char.isalnum() or char > b"\x7f" else b" "
            for char in all_bytes
        ),
        "u1",
    )
    data, offsets = from_binary(texts)
    tokens = pc.ascii_split_whitespace(
        to_binary(translation_table.take(data), offsets).view(pa.string())
    )
    # Leading and trailing separators produce empty tokens.
    is_term = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_term),
        lengths_to_offsets(is_term)[tokens.offsets.to_numpy()],
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return each text's length (``n_terms``), the vocabulary indices of its ``terms``, and their ``counts``."""
    terms, offsets = split_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    row_term_keys, counts = np.unique(
        (offsets_to_row_indices(offsets) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    list_offsets = pa.array(
        np.searchsorted(row_term_keys >> 32, np.arange(len(texts) + 1)), pa.int32()
    )
    lists = (
        pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
        for values in (row_term_keys & 0xFFFFFFFF, counts)
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *lists], ["n_terms", "terms", "counts"]
    )


def _score_documents(
    docs: pa.RecordBatch, dag: SharingDag, idf: np.ndarray
) -> np.ndarray:
    """Return a BM25 score matrix with one row per item and one column per document."""
    terms, counts = (
        docs[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts")
    )
    doc_indices = np.repeat(
        np.arange(len(docs)), docs["terms"].value_lengths().to_numpy()
    )
    saturated_tf = (
        10**9
        * counts
        // (1000 * counts + SATURATION * docs["norm"].to_numpy()[doc_indices])
    )
    return dag.sums(terms, doc_indices, idf[terms] * saturated_tf, len(docs))


def _top_k_per_partition(
    batches: Iterator[pa.RecordBatch], dag: SharingDag, idf: np.ndarray, n_results: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top ``n_results`` documents per item, pruning those below the item's running cutoff."""
    docs_per_batch = max(ACCUMULATOR_CELLS // max(dag.n_nodes, dag.n_additions), 1)
    top_k = np.empty((3, 0), np.int64)
    cutoffs = np.ones(dag.n_queries, np.int64)
    chunks = (
        chunk
        for batch in batches
        for chunk in slice_by_size(batch, batch["terms"].value_lengths())
    )
    for docs in (
        chunk[start : start + docs_per_batch]
        for chunk in chunks
        for start in range(0, len(chunk), docs_per_batch)
    ):
        scores = _score_documents(docs, dag, idf)
        if len(docs) >= n_results:
            cutoffs = np.maximum(
                cutoffs, np.partition(scores, -n_results)[:, -n_results]
            )
        item_indices, doc_indices = np.nonzero(scores >= cutoffs[:, None])
        top_k = np.hstack(
            [
                top_k,
                [
                    item_indices,
                    scores[item_indices, doc_indices],
                    docs["doc_id"].fill_null(_NO_ID).to_numpy()[doc_indices],
                ],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[2], -top_k[1], top_k[0]))]
        item_offsets = find_run_offsets(top_k[0])
        ranks = (
            np.arange(top_k.shape[1])
            - item_offsets[offsets_to_row_indices(item_offsets)]
            + 1
        )
        cutoffs[top_k[0, ranks == n_results]] = top_k[1, ranks == n_results]
        top_k = top_k[:, ranks <= n_results]
    yield pa.record_batch(
        {
            "item": top_k[0],
            "score": top_k[1],
            "doc_id": pa.array(top_k[2], mask=top_k[2] == _NO_ID),
        }
    )


def _search_block(docs: DataFrame, items: pa.Table, n_results: int) -> DataFrame:
    spark = docs.sparkSession
    terms, offsets = split_terms(items["text"])
    if not len(terms):
        return empty_dataframe(spark, _HITS_SCHEMA)
    encoded_terms = terms.dictionary_encode()
    vocabulary = encoded_terms.dictionary
    queries = np.split(encoded_terms.indices.to_numpy(), offsets[1:-1])
    dag = SharingDag.mine(
        [Counter(query.tolist()) for query in queries], len(vocabulary)
    )

    counts_schema = "struct<n_terms long, terms array<int>, counts array<int>>"
    counts_col = apply_text_udf(
        lambda texts: _count_terms(texts, vocabulary), counts_schema
    ).alias("found")
    with ScratchSpace(spark) as scratch:
        term_counts = scratch.stage(
            docs.select(col("doc_id").cast("long"), counts_col).select(
                "doc_id", "found.*"
            )
        )
        n_docs, n_terms = term_counts.agg(
            count_if(col("n_terms") > 0), F.sum("n_terms")
        ).first()
        if not n_docs:
            return empty_dataframe(spark, _HITS_SCHEMA)
        idf = np.zeros(len(vocabulary), np.int64)
        for term, doc_freq in (
            term_counts.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .collect()
        ):
            idf[term] = floor(1000 * log((2 * n_docs + 2) / (2 * doc_freq + 1)))

        relative_length = expr(
            f"CAST(n_terms AS DECIMAL(19)) * {LENGTH_SHARE * n_docs} DIV {n_terms}"
        )
        matching_docs = term_counts.filter(size("terms") > 0).withColumn(
            "norm", 100 - LENGTH_SHARE + relative_length
        )
        candidates = matching_docs.mapInArrow(
            lambda batches: _top_k_per_partition(batches, dag, idf, n_results),
            "item long, score long, doc_id long",
        )
        ranked = top_n_per_group(
            candidates,
            ["item"],
            [desc("score"), asc_nulls_last("doc_id")],
            n_results,
            "rank",
        )
        item_ids = spark.createDataFrame(
            pa.table({"item": np.arange(len(items)), "item_id": items["item_id"]})
        )
        return stage_to_parquet(
            ranked.join(broadcast(item_ids), "item").select(
                "item_id", "rank", "doc_id", "score"
            )
        )


def ranked_search(
    docs: DataFrame, items: DataFrame, n_results: int = N_RESULTS
) -> DataFrame:
    """Return the top ``n_results`` documents per query in ``items`` (``item_id``, ``text``), with ``rank`` and ``score``.

    Scores use integer BM25, so they do not depend on summation order. Each score sums over the item's terms (see
    :func:`split_terms`), including repeats, and every document is scored. Only positive scores are returned. Ties are
    broken by ascending ``doc_id``, nulls last.

    Null or empty text has no terms: such documents are excluded from corpus statistics, and such items return no rows.
    Every row of ``docs`` is a separate document regardless of its id. Items are deduplicated by id using
    :func:`readingpacks.llm.rows.deduplicate_by_key`. The result is empty if either input is empty. Texts are read in
    full, at a cost linear in their length.
    """
    if n_results < 1:
        raise ValueError("n_results must be at least 1")
    queries = items.select(
        col("item_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    queries = deduplicate_by_key(queries, "item_id")
    n_blocks = ceil(estimate_corpus_bytes(queries) / ITEM_BYTES_PER_BLOCK)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    hits = (
        _search_block(
            docs, queries.filter(block_id == i).distinct().toArrow(), n_results
        )
        for i in range(n_blocks)
    )
    return reduce(
        DataFrame.union, hits, empty_dataframe(docs.sparkSession, _HITS_SCHEMA)
    )
