"""Topic modelling based on groups of words that co-occur more often than expected by chance.

The word co-occurrence matrix is never materialised. Its leading eigenvectors are computed with a Krylov subspace
method, where each matrix multiplication is one Spark aggregation over the answers. Topics are initialised by
clustering the resulting word embeddings by cosine similarity, then refined as a mixture of word distributions with a
few expectation-maximisation passes.

All words are included through feature hashing, so the model has a bounded size and needs no vocabulary.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    log,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from readingpacks.functions.text import extract_distinct_words
from readingpacks.scale.joins import broadcast_if_small
from readingpacks.scale.lineage import checkpoint, stage_to_parquet
from readingpacks.scale.ranking import top_n_per_group

N_TOPICS = 8
N_TOPIC_WORDS = 10
FEATURES_PER_THEME = 1 << 16
MIN_CONFIDENCE = 0.4

_N_DIRECTIONS = 20
_N_SUBSPACE_PASSES = 4
_N_MIXTURE_PASSES = 2
_N_STARTS, _N_CLUSTERING_STEPS = 8, 10
# Each co-occurrence is weighted by 1 / (number of other words in the answer). This is the minimum denominator.
_MIN_COOCCURRENCES = 10
# Additive smoothing: pseudocount per word, spread evenly across topics.
_SMOOTHING = 20


class TopicModel(NamedTuple):
    """The ``features`` seen in training, in ascending order, and their feature-by-topic ``weights`` matrix."""

    features: np.ndarray
    weights: np.ndarray


def _scatter_add(
    sources: np.ndarray, targets: np.ndarray, matrix: np.ndarray, n_targets: int
) -> np.ndarray:
    """Sum source rows into target rows, one column at a time to keep memory proportional to the number of pairs."""
    return np.stack(
        [
            np.bincount(targets, column.copy().take(sources), n_targets)
            for column in matrix.T
        ],
        axis=1,
    )


def _get_feature_indices(
    bags: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bag index and the index into ``features`` for each occurrence of a known feature."""
    indices = pc.index_in(bags.flatten(), pa.array(features))
    return (
        pc.list_parent_indices(bags).filter(indices.is_valid()).to_numpy(),
        indices.drop_null().to_numpy(),
    )


def _aggregate_votes(
    examples: DataFrame,
    features: np.ndarray,
    vectors: np.ndarray,
    vote_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """For each feature, sum the output of ``vote_fn`` over the answers that contain it.

    ``vote_fn`` receives each answer's summed feature ``vectors`` and its weight.
    """
    broadcast_vectors = examples.sparkSession.sparkContext.broadcast(
        (features, vectors.astype(np.float32))
    )
    sum_cols = [f"sum{index}" for index in range(vectors.shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_features, feature_vectors = broadcast_vectors.value
        totals = np.zeros(feature_vectors.shape)
        for batch in batches:
            answer_idx, feature_idx = _get_feature_indices(
                batch["features"], known_features
            )
            votes = vote_fn(
                _scatter_add(feature_idx, answer_idx, feature_vectors, len(batch)),
                batch["weight"].to_numpy()[:, None],
            )
            totals += _scatter_add(answer_idx, feature_idx, votes, len(known_features))
        is_nonzero = totals.any(axis=1)
        yield pa.record_batch(
            [known_features[is_nonzero], *totals[is_nonzero].T], ["feature", *sum_cols]
        )

    partial_sums = examples.mapInArrow(
        sum_partition,
        ", ".join(["feature int", *(f"{name} double" for name in sum_cols)]),
    )
    table = partial_sums.groupBy("feature").sum(*sum_cols).toArrow()
    broadcast_vectors.destroy()
    totals = np.zeros(vectors.shape)
    totals[np.searchsorted(features, table["feature"])] = np.stack(
        table.columns[1:], axis=1
    )
    return totals


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (np.linalg.norm(matrix, axis=1, keepdims=True) + 1e-30)


def _one_hot_argmax(scores: np.ndarray) -> np.ndarray:
    return np.eye(N_TOPICS)[scores.argmax(axis=1)]


def _posteriors(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _leading_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray],
    initial_block: np.ndarray,
    theme_masks: list[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield the top ``N_TOPICS`` eigenvectors for each theme's block of a block-diagonal matrix.

    Each pass over the data handles all themes at once.
    """
    basis = products = np.empty((len(initial_block), 0))
    product = initial_block
    for _ in range(_N_SUBSPACE_PASSES):
        block = np.zeros_like(initial_block)
        for mask in theme_masks:
            new_vectors = np.linalg.qr(np.hstack([basis[mask], product[mask]]))[0][
                :, basis.shape[1] :
            ]
            block[mask, : new_vectors.shape[1]] = new_vectors
        product = matmul(block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
    for mask in theme_masks:
        top_eigenvectors = np.linalg.eigh(basis[mask].T @ products[mask])[1][
            :, -N_TOPICS:
        ]
        yield _normalize_rows((products[mask] @ top_eigenvectors).T).T


def _fit_spherical_kmeans(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit spherical k-means with points weighted by squared norm, and return the best centroids of several restarts."""
    weights = (points**2).sum(axis=1)
    unit_vectors = _normalize_rows(points)

    def fit_once() -> np.ndarray:
        centroids = np.zeros((N_TOPICS, points.shape[1]))
        for topic in range(N_TOPICS):
            init_weights = (
                weights * (1 - (unit_vectors @ centroids.T).max(axis=1))
            ) ** 2 + 1e-30
            centroids[topic] = unit_vectors[
                rng.choice(len(unit_vectors), p=init_weights / init_weights.sum())
            ]
        for _ in range(_N_CLUSTERING_STEPS):
            centroids = _normalize_rows(
                _one_hot_argmax(unit_vectors @ centroids.T).T
                @ (unit_vectors * weights[:, None])
            )
        return centroids

    return max(
        (fit_once() for _ in range(_N_STARTS)),
        key=lambda centroids: weights @ (unit_vectors @ centroids.T).max(axis=1),
    )


def build_bags_of_words(answers: DataFrame) -> DataFrame:
    """Extract each answer's ``words`` and hashed ``features``, staged to Parquet for reuse across passes.

    Each theme has its own range of feature ids.
    """
    theme_offset = col("theme").cast("int") * FEATURES_PER_THEME
    features = transform(
        "words", lambda word: theme_offset + pmod(F.hash(word), lit(FEATURES_PER_THEME))
    )
    bags = answers.select(
        "reference",
        "response_no",
        "theme",
        extract_distinct_words(col("answer")).alias("words"),
    )
    return stage_to_parquet(
        bags.withColumn("features", sort_array(array_distinct(features)))
    )


def fit_topic_model(bags: DataFrame, seed: int) -> TopicModel:
    """Fit topics for each theme.

    Answers with the same set of words, such as checkbox answers and campaign submissions, are deduplicated.
    """
    n_cooccurrences = size("features") - 1
    distinct_bags = bags.filter(n_cooccurrences > 0).select("features").distinct()
    examples = checkpoint(
        distinct_bags.withColumn(
            "weight", 1 / greatest(n_cooccurrences, lit(_MIN_COOCCURRENCES))
        )
    )
    by_feature = examples.withColumn("feature", explode("features")).groupBy("feature")
    stats = (
        by_feature.agg(F.sum(col("weight") * n_cooccurrences), F.sum("weight"))
        .toArrow()
        .sort_by("feature")
    )
    features, degrees, diagonal = (column.to_numpy() for column in stats.columns)
    theme_masks = [
        features // FEATURES_PER_THEME == theme
        for theme in np.unique(features // FEATURES_PER_THEME)
    ]
    weights = np.zeros((len(features), N_TOPICS))
    if not theme_masks:
        return TopicModel(features, weights)

    rng = np.random.default_rng(abs(seed))
    scales = 1 / np.sqrt(degrees + degrees.mean())[:, None]

    def apply_modularity_matrix(block: np.ndarray) -> np.ndarray:
        vectors = block * scales
        product = (
            _aggregate_votes(examples, features, vectors, np.multiply)
            - diagonal[:, None] * vectors
        )
        for mask in theme_masks:
            product[mask] -= (
                np.outer(degrees[mask], degrees[mask] @ vectors[mask])
                / degrees[mask].sum()
            )
        return product * scales

    initial_block = (
        rng.normal(size=(len(features), _N_DIRECTIONS)) * degrees[:, None] * scales
    )
    for mask, embeddings in zip(
        theme_masks,
        _leading_eigenvectors(apply_modularity_matrix, initial_block, theme_masks),
    ):
        weights[mask] = (
            embeddings @ _fit_spherical_kmeans(embeddings, rng).T * scales[mask]
        )
    for e_step in [_one_hot_argmax] + [_posteriors] * (_N_MIXTURE_PASSES - 1):
        counts = _aggregate_votes(
            examples, features, weights, lambda scores, _, e_step=e_step: e_step(scores)
        )
        for mask in theme_masks:
            shares = (counts[mask].sum(axis=0) + 1) / (counts[mask].sum() + N_TOPICS)
            weights[mask] = np.log(
                (counts[mask] / shares + _SMOOTHING)
                / (counts[mask].sum(axis=1)[:, None] + _SMOOTHING)
            )
    return TopicModel(features, weights)


def assign(model: TopicModel, bags: DataFrame) -> DataFrame:
    """Add each answer's most likely ``topic`` and its ``confidence``. Answers with no words default to topic 1."""
    broadcast_model = bags.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("struct<topic int, confidence double>")
    def predict_topic(features: pa.Array) -> pa.Array:
        known_features, weights = broadcast_model.value
        answer_idx, feature_idx = _get_feature_indices(features, known_features)
        probabilities = _posteriors(
            _scatter_add(feature_idx, answer_idx, weights, len(features))
        )
        topics = probabilities.argmax(axis=1).astype(np.int32) + 1
        return pa.StructArray.from_arrays(
            [topics, probabilities.max(axis=1)], ["topic", "confidence"]
        )

    return (
        bags.withColumn("verdict", predict_topic("features"))
        .select(*bags.columns, "verdict.*")
        .drop("features")
    )


def add_topic_words(assignments: DataFrame) -> DataFrame:
    """Add ``topic_words``: the words most overrepresented in a topic relative to its theme, highest score first."""
    topic_keys = ["theme", "topic"]
    word_counts = checkpoint(
        assignments.select(*topic_keys, explode("words").alias("word"))
        .groupBy(*topic_keys, "word")
        .count()
    )
    topic_totals = word_counts.groupBy(*topic_keys).agg(F.sum("count").alias("volume"))
    topic_shares = topic_totals.withColumn(
        "share", col("volume") / F.sum("volume").over(Window.partitionBy("theme"))
    )
    expected = col("share") * F.sum("count").over(Window.partitionBy("theme", "word"))
    scored = word_counts.join(broadcast_if_small(topic_shares), topic_keys).withColumn(
        "surplus", col("count") * log(col("count") / expected)
    )
    top_words = top_n_per_group(
        scored,
        topic_keys,
        [desc("surplus"), desc("count"), "word"],
        N_TOPIC_WORDS,
        "rank",
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return assignments.join(
        broadcast_if_small(
            top_words.groupBy(*topic_keys).agg(ranked_words.alias("topic_words"))
        ),
        topic_keys,
        "left",
    ).select(
        "reference",
        "response_no",
        *topic_keys,
        coalesce("topic_words", array()).alias("topic_words"),
    )


def aggregate_topics_by_reference(
    assignments: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Collect the ``topics`` of the answers that meet ``min_confidence`` for each ``reference``.

    If none do, fall back to the topic of the highest-confidence answer. Answers at chance level are ignored.
    """
    confident_topics = sort_array(
        collect_list(when(col("confidence") >= min_confidence, col("topic")))
    )
    fallback = array(max_by("topic", struct("confidence", "topic")))
    above_chance = assignments.filter(col("confidence") > 1 / N_TOPICS)
    return above_chance.groupBy("reference").agg(
        when(size(confident_topics) > 0, confident_topics)
        .otherwise(fallback)
        .alias("topics")
    )
