"""Tests that the quality model computes an exact k-nearest-neighbour vote and is accurate on held-out documents."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from readingpacks.llm import jobs, quality
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text
from tests.support import read_table, records, tuples

RANDOM = Random(0)
HIGH_QUALITY_TEXTS = [generate_text(RANDOM, 60) for _ in range(30)]
# Synthetic low-quality texts: all caps with exclamation marks, and a single repeated word.
LOW_QUALITY_TEXTS = [
    generate_text(RANDOM, 60).upper().replace(" ", "!! ") for _ in range(15)
]
LOW_QUALITY_TEXTS += [f"{word} " * 60 for word in HIGH_QUALITY_TEXTS[0].split()[:15]]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
        (60, 1),
        (61, 1),
    ]
    labels = make_labels_df(
        spark,
        [
            *enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS)),
            *edge_case_labels,
        ],
    )
    return quality.fit_quality_model(
        documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS),
        labels,
        n_dimensions=8,
        n_neighbours=40,
    )


def test_trains_only_on_valid_labels(model):
    assert sorted(model.labels) == [0] * len(LOW_QUALITY_TEXTS) + [1] * len(
        HIGH_QUALITY_TEXTS
    )


def test_scores_match_weighted_knn_vote(model, monkeypatch):
    monkeypatch.setattr(quality, "DOCUMENTS_PER_BLOCK", 4)
    texts = [
        good_text[: 10 * i + 5] + " " + bad_text
        for i, (good_text, bad_text) in enumerate(
            zip(HIGH_QUALITY_TEXTS, LOW_QUALITY_TEXTS)
        )
    ]
    for text, score in zip(texts, model.scores(pa.array(texts)).to_pylist()):
        vector = quality.compute_term_weights(pa.array([text]))[0] @ model.projection
        cosines = [
            max(example @ vector, 0) / np.linalg.norm(vector)
            for example in model.examples
        ]
        neighbours = sorted(zip(np.power(cosines, quality.SHARPNESS), model.labels))[
            -40:
        ]
        expected = sum(weight * label for weight, label in neighbours) / sum(
            weight for weight, _ in neighbours
        )
        assert score == pytest.approx(expected, abs=1e-8)


def test_all_tied_neighbours_vote_regardless_of_order(model):
    for labels in ([1] * 10 + [0] * 30, [0] * 30 + [1] * 10):
        vector = (
            quality.compute_term_weights(pa.array(HIGH_QUALITY_TEXTS[:1]))
            @ model.projection
        )
        examples = np.repeat(vector / np.linalg.norm(vector), len(labels), axis=0)
        tied_model = quality.QualityModel(
            model.projection, examples, np.array(labels), n_neighbours=15
        )
        assert tied_model.scores(pa.array(HIGH_QUALITY_TEXTS[:2])).to_pylist() == [
            0.25,
            0.25,
        ]


def test_underrepresented_low_quality_pattern_scores_low(model):
    assert model.scores(pa.array(["again " * 80]))[0].as_py() < 0.05


def test_end_of_long_text_affects_score(model):
    clean_score, noisy_score = model.scores(
        pa.array(
            [
                " ".join(HIGH_QUALITY_TEXTS),
                " ".join(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS[:15] * 20),
            ]
        )
    ).to_pylist()
    assert clean_score > noisy_score


def test_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, *[HIGH_QUALITY_TEXTS[0]] * 3]
    ids = [*range(len(EDGE_CASE_TEXTS)), 9, 9, None]
    scores = column(quality.score_quality(documents(spark, texts, ids), model), "score")
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert len(set(scores[-3:])) == 1 and scores[-1] > 0.5
    assert quality.score_quality(documents(spark, []), model).count() == 0


def test_empty_training_set_gives_neutral_score(spark):
    empty_model = quality.fit_quality_model(
        documents(spark, []), make_labels_df(spark, [])
    )
    assert empty_model.scores(pa.array(["some words", ""])).to_pylist() == [0.5, 0]


def test_training_sample_is_capped_at_max_examples(spark):
    labels = make_labels_df(spark, ((doc_id, 1) for doc_id in range(30)))
    assert (
        len(
            quality.fit_quality_model(
                documents(spark, HIGH_QUALITY_TEXTS), labels, max_examples=7
            ).examples
        )
        == 7
    )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample, "labels")}
    scores = records(jobs.quality_scores(spark, sample))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scores
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores)
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in scores
        if row["held_out"] and row["doc_id"] in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        >= 0.97
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert tuples(jobs.quality_scores(spark, str(tmp_path))) == sorted(
        tuple(row.values()) for row in scores
    )
