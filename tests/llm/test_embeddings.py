"""Tests that quantized similarity estimates respect their error bounds and that the search matches brute force."""

import numpy as np
import pyarrow as pa
import pytest

from readingpacks.llm import embeddings, jobs
from readingpacks.llm.binary_codes import QuantizedVectors, random_rotation
from readingpacks.llm.vector_search import NO_BUCKET, SearchConfig
from tests.llm.corpus import components, with_conflicting_columns
from tests.support import read_table, tuples


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        with_conflicting_columns(
            {
                "vec_id": ids,
                "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
            }
        )
    )


def expected_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.9])
def test_estimates_are_unbiased_and_rarely_fall_below_error_margin(cosine):
    rng = np.random.default_rng(0)
    errors = []
    margins = []
    base_vector = np.eye(40)[0]
    pair = np.stack([base_vector, make_vectors_at_cosine(rng, base_vector, cosine)])
    for trial in range(1500):
        codes = QuantizedVectors.unpack(
            pa.table(
                QuantizedVectors.of(
                    pair @ random_rotation(40, rng), np.array([trial, ~trial])
                ).pack()
            )
        )
        errors.append(codes.estimates(codes)[0, 1] - cosine)
        margins.append(codes.margins(codes, cosine, 0.05)[0, 1])
    assert abs(np.mean(errors)) < 4 * np.std(errors) / np.sqrt(len(errors))
    assert np.mean(np.add(errors, margins) < 0) < 0.05
    assert np.mean(margins) < 3 * np.std(errors)


def test_error_bounds_prune_nearly_all_unrelated_pairs():
    codes = QuantizedVectors.of(
        unit(np.random.default_rng(1).normal(size=(500, 64))), np.arange(500)
    )
    is_candidate = codes.estimates(codes) + codes.margins(codes, 0.9, 1e-4) >= 0.9
    assert np.triu(is_candidate, 1).sum() < 10


def test_skewed_buckets_are_tiled_without_missing_or_duplicate_links(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(embeddings, "VECTORS_PER_BUCKET", 25)
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(100, 64)))
    loose_cluster = make_vectors_at_cosine(
        rng, base_vectors[[0] * 120], rng.uniform(0.88, 1, (120, 1))
    )
    tight_clusters = make_vectors_at_cosine(
        rng,
        np.vstack([loose_cluster[[0] * 150], base_vectors[[2] * 80]]),
        rng.uniform(0.97, 1, (230, 1)),
    )
    chain = [base_vectors[1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.92))
    duplicates = [tight_clusters[:9], loose_cluster[[5] * 30], 3 * base_vectors[:5]]
    vectors = rng.permutation(
        np.vstack([base_vectors, loose_cluster, tight_clusters, chain, *duplicates])
    )
    result_df = embeddings.find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), miss_probability=1e-7
    )
    assert tuples(result_df) == expected_groups(vectors)


def test_tiling_skips_pairs_within_the_same_ball(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_BUCKET", 25)
    assignments_df = spark.range(5000).selectExpr(
        "id AS vec_id", "0 AS band", "0 AS bucket", "if(id < 40, -1, 0) AS ball"
    )
    assert embeddings._tile_buckets(assignments_df).count() == 4960 + 40 * (1 + 100)


def test_unsampled_clusters_are_assigned_balls_from_skewed_buckets(spark, monkeypatch):
    def spy_in_balls(encoded_df):
        ball_sizes.extend(
            tuples(encoded_df.filter("ball >= 0").groupBy("ball").count(), "count")
        )
        return original_in_balls(encoded_df)

    original_in_balls = embeddings._in_balls
    ball_sizes = []
    rng = np.random.default_rng(6)
    for name, value in {
        "VECTORS_PER_BUCKET": 25,
        "SAMPLE_SIZE": 2,
        "_in_balls": spy_in_balls,
    }.items():
        monkeypatch.setattr(embeddings, name, value)
    base_vectors = unit(rng.normal(size=(300, 64)))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                make_vectors_at_cosine(
                    rng, np.repeat(base_vectors[:6], 149, axis=0), 0.99
                ),
            ]
        )
    )
    assert tuples(
        embeddings.find_near_duplicate_vectors(make_embeddings_df(spark, vectors))
    ) == expected_groups(vectors)
    assert ball_sizes == [(150,)] * 6


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(3)
    base_vectors = unit(rng.normal(size=(3000, 64)))
    paired_vectors = make_vectors_at_cosine(
        rng, base_vectors, np.repeat([0.9 + 1e-9, 0.9 - 1e-9], 1500)[:, None]
    )
    link_counts = tuples(
        embeddings.find_near_duplicate_vectors(
            make_embeddings_df(spark, np.vstack([base_vectors, paired_vectors]))
        ),
        "vec_id",
        "n_links",
    )
    assert sum(n_links for _, n_links in link_counts[:1500]) >= 1495
    assert sum(n_links for _, n_links in link_counts[1500:3000]) == 0


def test_cosine_threshold_is_inclusive(spark):
    result_df = embeddings.find_near_duplicate_vectors(
        make_embeddings_df(spark, [[3.0, 1.0, 0.0], [3.0, 0.0, 1.0]]),
        miss_probability=1e-7,
    )
    assert tuples(result_df, "n_links") == [(1,), (1,)]


def make_anisotropic_vectors(rng: np.random.Generator, n_vectors: int) -> np.ndarray:
    """Generate unit vectors with a mean pairwise cosine of 0.7. The first ten lie close to the mean direction."""
    vectors = unit(
        np.sqrt(0.7) * np.eye(64)[0] + rng.normal(0, np.sqrt(0.3 / 64), (n_vectors, 64))
    )
    vectors[:10] = make_vectors_at_cosine(rng, np.eye(64)[[0] * 10], 0.95)
    return vectors


def test_centred_bands_reduce_candidate_pairs_and_preserve_recall_for_anisotropic_vectors():
    rng = np.random.default_rng(4)
    base_vectors = make_anisotropic_vectors(rng, 2000)
    vectors = np.vstack([base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.9)])
    batch = pa.record_batch(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    )

    def measure_candidate_rate_and_recall(config: SearchConfig) -> tuple[float, float]:
        encoded = pa.Table.from_batches(config.encode([batch]))
        base_buckets, paired_buckets = np.split(
            np.stack(encoded["buckets"].to_numpy()), 2
        )
        sizes = np.concatenate(
            [
                np.unique(band[band != NO_BUCKET], return_counts=True)[1]
                for band in base_buckets.T
            ]
        )
        return (sizes * (sizes - 1)).sum() / len(base_buckets) ** 2, (
            (base_buckets == paired_buckets) & (base_buckets != NO_BUCKET)
        ).any(axis=1).mean()

    baseline_config = SearchConfig.with_buckets(
        10**6 / embeddings.VECTORS_PER_BUCKET, 0.9, embeddings.MISS_PROBABILITY / 2, 0
    )
    baseline_rate, _ = measure_candidate_rate_and_recall(baseline_config)
    centred_rate, recall = measure_candidate_rate_and_recall(
        baseline_config.with_origin(batch[:2000], 10**6)
    )
    assert centred_rate < baseline_rate / 3 and recall >= 0.999


def test_links_are_deduplicated_across_centred_and_uncentred_bands(spark, monkeypatch):
    monkeypatch.setattr(
        SearchConfig,
        "_cost",
        lambda config, *_: -config.core_radius if config.origin else 0,
    )
    rng = np.random.default_rng(5)
    vectors = make_anisotropic_vectors(rng, 300)
    vectors = np.vstack(
        [
            vectors,
            make_vectors_at_cosine(rng, vectors[:150], rng.uniform(0.88, 1, (150, 1))),
        ]
    )
    assert tuples(
        embeddings.find_near_duplicate_vectors(
            make_embeddings_df(spark, vectors), miss_probability=1e-6
        )
    ) == expected_groups(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [1.0],
        [1.0, 1.0],
    ]
    result_df = embeddings.find_near_duplicate_vectors(
        make_embeddings_df(
            spark, invalid_vectors + valid_vectors, [*range(15), 14, 15, 16, None]
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (None, *range(12), 15, 16)]
    assert tuples(result_df) == [
        *singletons[:-2],
        (12, 2, 12, True),
        (13, 2, 12, False),
        (14, 2, 12, False),
        *singletons[-2:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        tuples(embeddings.find_near_duplicate_vectors(make_embeddings_df(spark, [])))
        == []
    )


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = sorted(read_table(sample, "embeddings"), key=lambda row: row["vec_id"])
    result_df = jobs.embedding_copies(spark, sample)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert tuples(result_df) == expected_groups(
        np.array([row["embedding"] for row in rows])
    )
