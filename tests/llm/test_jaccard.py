"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from readingpacks.llm import jaccard, jobs, shingles
from readingpacks.llm.linking import find_connected_components
from readingpacks.llm.prefix_filter import PrefixIndex, find_links_in_tile
from readingpacks.llm.statements import NEAR_DUPLICATES_SQL
from readingpacks.scale.lineage import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    components,
    documents,
    edited,
    generate_text,
    shingle_set,
)
from tests.support import assert_same_table, largest_task_share, tuples


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction = Fraction(3, 4)
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left, right in combinations(sorted(sets), 2)
        if (n_common := len(sets[left] & sets[right]))
        and n_common >= threshold * len(sets[left] | sets[right])
    ]


def expected_groups(texts: list) -> list[tuple]:
    sets = dict(enumerate(map(shingle_set, texts)))
    return [
        (doc_id, len(sets[doc_id]), group_id)
        for doc_id, group_id in components(sets, find_similar_pairs(sets)).items()
    ]


def make_tile(sets: list[frozenset]) -> pa.Table:
    tokens = [np.array(sorted(members), np.int64).tobytes() for members in sets]
    roles = {"host": [True] * len(sets), "probe": [True] * len(sets)}
    return pa.table(
        {
            "set_id": range(len(sets)),
            "size": list(map(len, sets)),
            "tokens": tokens,
            **roles,
        }
    )


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with a near-duplicate cluster, an edit chain, a shared passage, a threshold tie and edge cases."""
    rng = Random(0)
    original = generate_text(rng, 90)
    passage = generate_text(rng, 40)
    chain = [generate_text(rng, 60)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 2))
    near_duplicates = [edited(rng, original, rng.randrange(7)) for _ in range(120)]
    shared_passage_texts = [
        f"{generate_text(rng, rng.randrange(1, 16))} {passage}" for _ in range(40)
    ]
    boundary_cases = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "A\tB",
        "a  b ",
        "b a",
        "É",
        "é",
    ]
    result = [
        *near_duplicates,
        *chain,
        *shared_passage_texts,
        *boundary_cases,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[original.upper()] * 30,
    ]
    rng.shuffle(result)
    return result


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_filters_keep_all_similar_pairs_and_verify_each_once(threshold, monkeypatch):
    rng = Random(1)
    original_verify = PrefixIndex.verified
    verified_pairs = []

    def verify_spy(index, probe, hosts):
        verified_pairs.extend((probe, host) for host in hosts)
        return original_verify(index, probe, hosts)

    monkeypatch.setattr(PrefixIndex, "verified", verify_spy)
    for n_tokens in (4, 12, 40):
        sets = [
            frozenset(rng.sample(range(n_tokens), rng.randint(1, n_tokens)))
            for _ in range(150)
        ]
        expected = find_similar_pairs(dict(enumerate(sets)), threshold)
        for all_pairs in (True, False):
            verified_pairs.clear()
            links = sorted(
                zip(
                    *find_links_in_tile(make_tile(sets), threshold, all_pairs)
                    .to_pydict()
                    .values()
                )
            )
            assert len(verified_pairs) == len(set(map(frozenset, verified_pairs)))
            assert (
                links == expected
                if all_pairs
                else set(links) <= set(expected) and len(links) < len(sets)
            )
            assert components(range(150), links) == components(range(150), expected)


def test_each_filter_prunes_a_candidate():
    probe = frozenset({0, 1, 2, *range(100, 109)})
    too_long = frozenset({*probe, *range(200, 206)})
    late_overlap = frozenset({100, *range(101, 112)})
    different_suffix = frozenset({0, 1, 2, *range(10, 19)})
    similar = probe - {108}
    index = PrefixIndex(
        make_tile([too_long, late_overlap, different_suffix, similar, probe]),
        4,
        Fraction(3, 4),
    )
    assert index.candidates(4).tolist() == [3]


def test_tokens_are_sorted_by_ascending_frequency(spark):
    docs = documents(spark, ["often twice once", "often twice", *["often"] * 4])
    sets = (
        shingles.build_frequency_ordered_sets(docs, 1, Fraction(1, 2))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    (often_token,) = np.frombuffer(sets[2]["tokens"], np.int64)
    twice_token, last_token = np.frombuffer(sets[0]["tokens"], np.int64)
    assert (sets[0]["size"], last_token, sets[0]["prefix"]) == (
        3,
        often_token,
        [twice_token],
    )


def test_groups_match_brute_force_when_large_clusters_are_split(
    spark, texts, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard, "BYTES_PER_FAMILY", 20_000)
    monkeypatch.setattr(shingles, "MAX_BYTES_PER_CHUNK", 100_000)
    assert tuples(
        jaccard.find_near_duplicate_groups(documents(spark, texts))
    ) == expected_groups(texts)


def test_token_matches_grow_linearly_with_shared_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BYTES_PER_FAMILY", 20_000)
    rng = Random(2)
    boilerplate = generate_text(rng, 84)

    def count_matches(n_docs: int) -> int:
        texts = [f"{boilerplate} {generate_text(rng, 20)}" for _ in range(n_docs)]
        texts += [edited(rng, text, 1) for text in texts[::10]]
        with ScratchSpace(spark) as scratch:
            join = jaccard._SimilarityJoin(
                documents(spark, texts), 5, 0.75, False, scratch
            )
            return join._token_matches(join._families()[0]).count()

    assert count_matches(1200) < 2.2 * count_matches(600)


def test_long_probe_prefix_matches_index_prefix_of_smaller_set(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BYTES_PER_FAMILY", 5_000)
    rng = Random(3)
    boilerplate = generate_text(rng, 84)
    texts = [f"{boilerplate} {generate_text(rng, n_words)}" for n_words in range(1, 40)]
    links = jaccard.find_similar_sets(documents(spark, texts)).links
    assert tuples(links) == find_similar_pairs(dict(enumerate(map(shingle_set, texts))))


def test_token_encodes_document_frequency_bound(spark):
    texts = ["hot warm cold"] * 2 + ["hot warm"] * 18 + ["hot"] * 20
    sets = shingles.build_frequency_ordered_sets(
        documents(spark, texts), 1, Fraction(1, 100)
    )
    counts = sets.selectExpr("explode(prefix) AS token").groupBy("token").count()
    for min_frequency, expected in [
        (2, [2, 20, 40]),
        (20, [20, 40]),
        (40, [40]),
        (60, []),
    ]:
        assert tuples(
            counts.filter(shingles.may_have_min_doc_frequency("token", min_frequency)),
            "count",
        ) == list(zip(expected))


def test_labeling_exact_duplicates_avoids_task_skew(spark, as_if_large):
    with ScratchSpace(spark) as scratch:
        join = jaccard._SimilarityJoin(
            documents(spark, ["a b c d e f"] * 400), 5, 0.75, False, scratch
        )
        members = join.per_document(join.distinct, "set_id")
        assert tuples(members) == [(doc_id, 2, 0) for doc_id in range(400)]
        assert largest_task_share(members, "set_id = 0") < 1 / 3


def test_labeling_giant_component_avoids_task_skew(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("readingpacks.scale.components.EDGES_PER_TASK", 200)
    with ScratchSpace(spark) as scratch:
        component_labels = find_connected_components(
            spark.range(400).selectExpr("id", "400L AS hub"), scratch
        )
        assert tuples(component_labels) == [(node, 0) for node in range(401)]
        assert largest_task_share(component_labels, "component_id = 0") < 1 / 3


def test_every_link_between_distinct_sets_is_listed_once(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "BYTES_PER_FAMILY", 20_000)
    members, links = jaccard.find_similar_sets(
        documents(spark, texts), n_words=3, threshold=0.6
    )
    sets = [shingle_set(text, 3) for text in texts]
    set_ids = [
        sets.index(doc_shingles) if doc_shingles else doc_id
        for doc_id, doc_shingles in enumerate(sets)
    ]
    assert tuples(members, "doc_id", "set_id") == list(enumerate(set_ids))
    assert tuples(links) == find_similar_pairs(
        {set_id: sets[set_id] for set_id in set_ids}, Fraction(3, 5)
    )


def test_null_and_duplicate_ids(spark):
    docs = documents(spark, ["x y", "x y", "x y", "a", "x y"], [None, 7, 7, -2, -2])
    assert tuples(jaccard.find_near_duplicate_groups(docs)) == [
        (None, 1, None),
        (-2, 1, -2),
        (7, 1, -2),
    ]


def test_empty_input(spark):
    assert tuples(jaccard.find_near_duplicate_groups(documents(spark, []))) == []


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_same_table(
        jobs.near_copies(spark, sample).toArrow(),
        run_corpus_sql(sample, NEAR_DUPLICATES_SQL),
    )
