"""Document quality scoring with a weighted k-nearest-neighbours classifier.

Each text is converted to a term weight vector and reduced to a few dimensions by latent semantic analysis. The
labelled vectors are broadcast and compared with every document using blocked matrix multiplication. The labels of the
nearest neighbours are then averaged, weighted by cosine similarity. The corpus is read once and never shuffled.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, sha2, xxhash64

from readingpacks.llm.arrays import (
    TokenizedTexts,
    from_binary,
    apply_text_udf,
    offsets_to_row_indices,
    split_words,
    to_binary,
)

MAX_EXAMPLES = 8192
N_DIMENSIONS = 64
N_NEIGHBOURS = 15
# Vote weight is cosine similarity raised to this power. All texts are somewhat similar, so a high exponent keeps
# distant neighbours from outvoting the few close matches of a rare document type.
SHARPNESS = 50
# Similarities within this floating-point tolerance are treated as ties.
TIE_MARGIN = 1e-12
DOCUMENTS_PER_BLOCK = 256

# ASCII character classes. Two additional classes cover the remaining ASCII characters and all non-ASCII bytes.
_CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".,;:?'\"()-",
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 2
_N_WORD_BUCKETS = 448
_N_LENGTHS = 32
_N_DISTANCES = 32
_N_TERMS = _N_CLASSES**3 + _N_WORD_BUCKETS + _N_LENGTHS + _N_DISTANCES


def _build_byte_class_lookup() -> np.ndarray:
    lookup = np.repeat(np.uint16([_N_CLASSES - 2, _N_CLASSES - 1]), 128)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        lookup[list(characters.encode())] = class_id
    return lookup


def _count_shape_trigrams(texts: pa.Array) -> np.ndarray:
    """Count the character-class trigrams in each text."""
    data, offsets = from_binary(texts)
    classes = _build_byte_class_lookup().take(data)
    trigrams = (classes[:-2] * _N_CLASSES + classes[1:-1]) * _N_CLASSES + classes[2:]
    ends = np.maximum(offsets[1:] - 2, offsets[:-1])
    return np.array(
        [
            np.bincount(trigrams[start:end], minlength=_N_CLASSES**3)
            for start, end in zip(offsets, ends)
        ]
    )


def _repeat_distances(words: TokenizedTexts, row_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(row_indices))
    )
    positions = sorted_keys & 0xFFFFFFFF
    gaps = np.diff(sorted_keys)
    repeats = np.flatnonzero(
        gaps <= positions[1:] - words.offsets[row_indices[positions[1:]]]
    )
    distances = np.zeros(len(row_indices), np.int64)
    distances[positions[repeats + 1]] = np.frexp(gaps[repeats])[1]
    return distances


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per full text, holding the square roots of its relative term frequencies.

    Terms come from four equally weighted feature groups: character-class trigrams, hashed words, word lengths, and
    word repeat distances. A text with no words gets a row of zeros.
    """
    words = split_words(texts)
    row_indices = offsets_to_row_indices(words.offsets)

    def count_terms(terms: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(
            row_indices * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)

    feature_groups = (
        _count_shape_trigrams(texts),
        count_terms(
            (words.hashes % _N_WORD_BUCKETS).astype(np.int64)[words.codes],
            _N_WORD_BUCKETS,
        ),
        count_terms(np.minimum(words.lengths, _N_LENGTHS - 1)[words.codes], _N_LENGTHS),
        count_terms(_repeat_distances(words, row_indices), _N_DISTANCES),
    )
    frequencies = np.hstack(
        [
            group / np.maximum(group.sum(axis=1, keepdims=True), 1)
            for group in feature_groups
        ]
    )
    return (
        np.sqrt(frequencies, dtype=np.float32) * (np.diff(words.offsets) > 0)[:, None]
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(vectors.dtype).tiny
    )


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(DOCUMENTS_PER_BLOCK, len(rows), DOCUMENTS_PER_BLOCK))


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the ``projection`` from terms to latent space, and labelled ``examples`` as unit vectors in it."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the weighted mean label of each text's neighbours: 0 if it has no words, 0.5 if none are similar.

        Examples tied with the last of the ``n_neighbours`` nearest also vote, so example order does not matter.
        """
        weights = compute_term_weights(texts)
        blocks = _split_into_blocks(_normalize_rows(weights @ self.projection))
        return pa.array(
            np.concatenate([self._vote(block) for block in blocks])
            * weights.any(axis=1)
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        default_scores = np.full(len(vectors), 0.5)
        if not (k := min(self.n_neighbours, len(self.labels))):
            return default_scores
        similarities = vectors @ self.examples.T
        cutoffs = np.partition(similarities, -k, axis=1)[:, -k] - TIE_MARGIN
        rows, neighbours = np.nonzero(
            similarities >= np.maximum(cutoffs, TIE_MARGIN)[:, None]
        )
        votes = similarities[rows, neighbours] ** SHARPNESS
        total, positive = (
            np.bincount(rows, weights, len(vectors))
            for weights in (votes, votes * self.labels[neighbours])
        )
        # Round off floating-point noise, which depends on how the rows were split into blocks.
        return np.divide(positive, total, out=default_scores, where=total > 0).round(9)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the labelled documents and return float16 term weights and the mean label for each distinct text."""
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    distinct_texts = labelled_docs.groupBy("text").agg(avg("label").alias("label"))

    def encode_term_weights(texts: pa.Array) -> pa.Array:
        return to_binary(
            compute_term_weights(texts).astype(np.float16),
            np.arange(len(texts) + 1) * _N_TERMS,
        )

    features = distinct_texts.select(
        sha2("text", 256).alias("lot"),
        apply_text_udf(encode_term_weights, "binary"),
        "label",
    )
    table = features.orderBy("lot").limit(max_examples).toArrow()
    weights = from_binary(table.column(1), np.float16)[0].reshape(-1, _N_TERMS)
    has_words = weights.any(axis=1)
    return weights[has_words], table["label"].to_numpy()[has_words]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_dimensions: int = N_DIMENSIONS,
    n_neighbours: int = N_NEIGHBOURS,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_examples`` documents are sampled by id hash. This bounds memory use: fitting takes 2 KB per example,
    and the broadcast 8 bytes per example per dimension. Other label values are ignored, as are labels for missing
    documents or those with no words. Duplicate labels are averaged, and duplicate texts become a single example with
    their mean label.
    """
    weights, mean_labels = _sample_training_examples(docs, labels, max_examples)
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    blocks = _split_into_blocks(weights)
    # The leading eigenvectors of the term Gram matrix are the right singular vectors of the TF-IDF matrix.
    _, eigenvectors = np.linalg.eigh(
        sum((tfidf := block * idf).T @ tfidf for block in blocks)
    )
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(n_dimensions, len(weights))]
    )
    examples = np.vstack([_normalize_rows(block @ projection) for block in blocks])
    return QualityModel(projection, examples, mean_labels, n_neighbours)


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return a column scoring ``text`` from 0 to 1; see :meth:`QualityModel.scores`. Null text scores 0."""
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    return apply_text_udf(
        lambda texts: QualityModel(**broadcast_model.value).scores(texts),
        "double",
        text,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the quality ``score`` of each row's text.

    Rows are processed independently, so null and duplicate ids are preserved, and empty input yields empty output.
    Each text, however long, is read in full by a single task, using memory proportional to its length.
    """
    return docs.select("doc_id", quality_score(docs.sparkSession, model).alias("score"))
