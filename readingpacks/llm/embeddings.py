"""Near-duplicate detection for embeddings, using binary codes to filter candidates before exact verification.

Identical vectors are deduplicated and the rest are quantized. LSH bands of random sign bits assign the codes to
buckets, and hot buckets are split into tiles. Within a tile, a pair is a candidate if the confidence bound of its
estimated similarity reaches the threshold. Only vectors in candidate pairs are fetched, and each candidate pair is
verified in the first band that contains it. Tiles emit link counts and a spanning forest, so the full set of pairs is
never materialized as rows.

Embeddings often share a dominant direction. In that case, the LSH hyperplanes pass through a point near their mean,
fitted on a sample.

A very large cluster of near duplicates would still have quadratic cost, so such clusters are detected in a sample and
enclosed in balls. Members of a ball are known to link and are compared only with the other vectors in their buckets,
which does not affect the result. In a large table, a cluster can fill many buckets and still be missed by the sample,
so the hot buckets of one band are sampled as well.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    when,
    xxhash64,
)

from readingpacks.llm.binary_codes import CODE_FIELDS, QuantizedVectors
from readingpacks.llm.linking import find_connected_components
from readingpacks.llm.rows import explode_salts, deduplicate_by_key, assign_salt
from readingpacks.llm.vector_search import NO_BALL, NO_BUCKET, TILE_KEYS, SearchConfig
from readingpacks.scale.joins import Salting, broadcast_if_small, checkpoint_and_measure
from readingpacks.scale.lineage import ScratchSpace, stage_to_parquet
from readingpacks.scale.ranking import top_n_per_group

COSINE_THRESHOLD = 0.9
MISS_PROBABILITY = 1e-3
VECTORS_PER_BUCKET = 1024
BANDS_PER_PASS = 16
SAMPLE_SIZE = 2048
SAMPLES_PER_HOT_BUCKET = 64
# Ball centres are sent to every task, so only the largest clusters get a ball. The rest are compared in tiles.
MAX_HOT_BUCKET_BALLS = 4096

_MIN_SAMPLED_MEMBERS = 3
_ENCODED_SCHEMA = f"{CODE_FIELDS}, buckets array<long>, ball int"
_BUCKET_KEYS = ["band", "bucket"]
_BUCKET_MEMBERS_SCHEMA = (
    "band int, bucket long, low_part int, high_part int, part int, vec_id long"
)
_MATCHES_SCHEMA = "vec_id long, n_links long, partners array<long>"


def _with_fingerprint(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit ``fingerprint`` for exact deduplication. It is null for rows with a null id or invalid vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    fingerprint = array(*(xxhash64(lit(seed), "embedding") for seed in range(2)))
    return vectors.withColumn("fingerprint", when(is_valid, fingerprint))


def _to_embedding_batch(sample: pa.Table) -> pa.RecordBatch:
    return pa.record_batch({"embedding": sample["embedding"].combine_chunks()})


def _encode_vectors(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    return vectors.mapInArrow(
        config.encode, ", ".join([*map(" ".join, vectors.dtypes), _ENCODED_SCHEMA])
    )


def _add_hot_bucket_balls(vectors: DataFrame, config: SearchConfig) -> SearchConfig:
    """Add balls for the clusters in the hot buckets of one band. Only ids and sampled vectors are shuffled."""

    def find_centres(sample: pa.Table) -> pa.Table:
        bucket_size = sample["count"][0].as_py()
        min_members = max(
            len(sample) * VECTORS_PER_BUCKET / (2 * bucket_size), _MIN_SAMPLED_MEMBERS
        )
        centres = list(
            config.with_balls(
                _to_embedding_batch(sample.sort_by("vec_id")), min_members
            ).centres
        )
        return sample.select(["count", "bucket"])[: len(centres)].append_column(
            "centre", pa.array(centres, pa.list_(pa.float64()))
        )

    valid = vectors.dropna(subset="fingerprint")
    unclustered = _encode_vectors(valid, config.with_one_band()).filter(
        col("ball") == NO_BALL
    )
    distinct = (
        unclustered.groupBy("fingerprint")
        .agg(F.min("vec_id"), F.min(col("buckets")[0]))
        .drop("fingerprint")
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        assignments = scratch.stage(distinct.toDF("vec_id", "bucket"))
        hot_buckets = (
            assignments.groupBy("bucket")
            .count()
            .filter(col("count") > 2 * VECTORS_PER_BUCKET)
        )
        largest_first = [desc("count"), "bucket"]
        hot_rows = assignments.join(
            broadcast(hot_buckets.orderBy(largest_first).limit(MAX_HOT_BUCKET_BALLS)),
            "bucket",
        )
        sampled_ids = broadcast_if_small(
            top_n_per_group(
                hot_rows,
                ["bucket"],
                [xxhash64("vec_id")],
                SAMPLES_PER_HOT_BUCKET,
                "place",
            )
        )
        samples = valid.join(sampled_ids, "vec_id").groupBy("bucket")
        candidate_centres = samples.applyInArrow(
            find_centres, "count long, bucket long, centre array<double>"
        )
        top_centres = (
            candidate_centres.orderBy(*largest_first, "centre")
            .limit(MAX_HOT_BUCKET_BALLS)
            .collect()
        )
    return config.with_more_balls(np.array(row.centre) for row in top_centres)


def _plan_search(
    vectors: DataFrame, threshold: float, miss_probability: float, seed: int
) -> SearchConfig:
    """Size and centre the LSH bands, and add balls for clusters that would fill at least half a bucket."""
    n_vectors = vectors.count()
    n_buckets = n_vectors / VECTORS_PER_BUCKET
    sample = (
        vectors.dropna(subset="fingerprint")
        .orderBy(xxhash64("vec_id"))
        .limit(SAMPLE_SIZE)
        .toArrow()
    )
    min_members = max(len(sample) / max(2 * n_buckets, 1), _MIN_SAMPLED_MEMBERS)
    config = SearchConfig.with_buckets(n_buckets, threshold, miss_probability / 2, seed)
    sample_batch = _to_embedding_batch(sample)
    config = config.with_balls(sample_batch, min_members).with_origin(
        sample_batch, n_vectors
    )
    is_undersampled = SAMPLE_SIZE < 2 * n_buckets * _MIN_SAMPLED_MEMBERS
    return _add_hot_bucket_balls(vectors, config) if is_undersampled else config


def _tile_buckets(assignments: DataFrame) -> DataFrame:
    """Split hot buckets into salted parts, and replicate each row once per part it must be compared with.

    Members of a bucket's largest ball go into separate parts, numbered last, which are not compared with each other.
    """
    max_size = 2 * VECTORS_PER_BUCKET
    size = col("count")
    ball_size = when(col("ball") != NO_BALL, size)
    largest_ball_size = coalesce(F.max(ball_size), lit(0))
    sizes = assignments.groupBy(*_BUCKET_KEYS, "ball").count()
    layouts = sizes.groupBy(*_BUCKET_KEYS).agg(
        (F.sum(size) > max_size).alias("is_crowded"),
        max_by("ball", ball_size).alias("largest_ball"),
        ceil(largest_ball_size / max_size).cast("int").alias("n_closed"),
        ceil((F.sum(size) - largest_ball_size) / max_size).cast("int").alias("n_open"),
    )
    hot_buckets = checkpoint_and_measure(layouts.filter("is_crowded"))
    assignments = (
        Salting(assignments, _BUCKET_KEYS)
        .look_up(assignments, hot_buckets, "vec_id", "left")
        .fillna({"n_closed": 0, "n_open": 1})
    )
    in_largest_ball = col("ball") == col("largest_ball")
    n_open = col("n_open")
    part = when(in_largest_ball, n_open + assign_salt("vec_id", "n_closed")).otherwise(
        assign_salt("vec_id", "n_open")
    )
    n_replicas = when(in_largest_ball, n_open).otherwise(n_open + col("n_closed"))
    tiled = assignments.filter(n_open > 0).withColumns(
        {"part": part, "n_faced": n_replicas}
    )
    tiled = tiled.withColumn("faced", explode_salts("n_faced"))
    return tiled.withColumns(
        {"low_part": least("part", "faced"), "high_part": greatest("part", "faced")}
    )


def _find_links_in_bands(
    coded: DataFrame, config: SearchConfig, first_band: int
) -> DataFrame:
    """Return link counts and spanning-forest edges for up to ``BANDS_PER_PASS`` bands, starting at ``first_band``."""
    payload_cols = ["vec_id", "ball", *QuantizedVectors._fields]
    assignments = coded.select(
        *payload_cols, posexplode("buckets").alias(*_BUCKET_KEYS)
    ).filter(col("bucket") != NO_BUCKET)
    assignments = _tile_buckets(
        assignments.filter(
            col("band").between(first_band, first_band + BANDS_PER_PASS - 1)
        )
    )
    tiles = assignments.select(*TILE_KEYS, "part", *payload_cols).groupBy(*TILE_KEYS)
    candidates = tiles.applyInArrow(
        lambda tile: config.screen(tile), _BUCKET_MEMBERS_SCHEMA
    ).join(coded.drop("fingerprint"), "vec_id")
    return candidates.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: config.confirm(tile), _MATCHES_SCHEMA
    )


def _in_balls(coded: DataFrame) -> DataFrame:
    """Return link counts and spanning-forest edges for the pairs within each ball."""
    members = coded.filter(col("ball") != NO_BALL)
    balls = members.groupBy("ball").agg(
        F.sum("n_copies").alias("size"), array(F.min("vec_id")).alias("partners")
    )
    return members.join(broadcast_if_small(balls), "ball").selectExpr(
        "vec_id", "size - n_copies AS n_links", "partners"
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_probability: float = MISS_PROBABILITY,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the row with that id.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    There are no false positives. A pair exactly at the threshold is missed with probability at most
    ``miss_probability``, regardless of table size, and more similar pairs are missed far less often.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links. Vectors of different
    lengths are never linked. A row with a null id has no links, has a null component and is kept. Rows are deduplicated
    by id; see :func:`readingpacks.llm.rows.deduplicate_by_key`. Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold and the miss probability must lie between 0 and 1"
        )
    fingerprinted = _with_fingerprint(
        deduplicate_by_key(
            vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id"
        )
    )
    config = _plan_search(fingerprinted, threshold, miss_probability, seed)
    by_fingerprint = fingerprinted.dropna(subset="fingerprint").groupBy("fingerprint")
    distinct = by_fingerprint.agg(
        F.min("vec_id").alias("vec_id"),
        count("*").alias("n_copies"),
        first("embedding").alias("embedding"),
    )

    with ScratchSpace(vectors.sparkSession) as scratch:
        coded = scratch.stage(_encode_vectors(distinct, config))
        band_matches = (
            scratch.stage(_find_links_in_bands(coded, config, band))
            for band in range(0, config.n_bands, BANDS_PER_PASS)
        )
        matches = reduce(DataFrame.unionByName, band_matches, _in_balls(coded))
        components = find_connected_components(
            matches.select("vec_id", explode("partners")), scratch
        )
        link_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        labels = coded.join(link_counts, "vec_id", "left").join(
            components.withColumnRenamed("id", "vec_id"), "vec_id", "left"
        )
        labels = labels.select(
            "fingerprint",
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
            coalesce("component_id", "vec_id").alias("component_id"),
        )
        members = scratch.stage(fingerprinted.select("vec_id", "fingerprint"))
        invalid = members.filter(col("fingerprint").isNull()).selectExpr(
            "*", "0L AS n_links", "vec_id AS component_id"
        )
        labelled = Salting(members, ["fingerprint"]).join(
            members, labels, spread_by="vec_id"
        )
        result = invalid.unionByName(labelled).drop("fingerprint")
        return stage_to_parquet(
            result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )
