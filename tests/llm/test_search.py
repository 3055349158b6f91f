"""Tests that shared query evaluation gives the same ranking as brute-force scoring of every query-document pair."""

import re
from collections import Counter
from math import floor, log
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from readingpacks.llm import jobs, search
from readingpacks.llm.shared_sums import SharingDag
from readingpacks.llm.statements import BENCHMARK_MATCHES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    ascii_lower,
    generate_text,
)
from tests.support import assert_same_table, tuples


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_search(texts: list, items: list, n_results: int = 10) -> list[tuple]:
    term_freqs_by_doc = [Counter(terms_of(text)) for text in texts]
    n_docs = sum(map(bool, term_freqs_by_doc))
    n_terms = sum(term_freqs.total() for term_freqs in term_freqs_by_doc)
    doc_freqs = Counter(term for term_freqs in term_freqs_by_doc for term in term_freqs)

    def compute_bm25(query: Counter, term_freqs: Counter) -> int:
        length_norm = 25 + 75 * term_freqs.total() * n_docs // n_terms
        idf = {
            term: floor(1000 * log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term in query
        }
        return sum(
            query[term]
            * idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in query
        )

    hits = []
    for item_id, query in enumerate(map(Counter, map(terms_of, items))):
        top_docs = sorted(
            (-compute_bm25(query, term_freqs), doc_id)
            for doc_id, term_freqs in enumerate(term_freqs_by_doc)
        )[:n_results]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return hits


def make_items_df(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.lists(st.integers(0, 11), max_size=25), min_size=1, max_size=12),
    st.integers(0, 99),
)
def test_dag_computes_correct_sum_per_query(queries, seed):
    values = np.random.default_rng(seed).integers(-50, 100, (12, 5)).clip(0)
    dag = SharingDag.mine([Counter(query) for query in queries], 12)
    sums = dag.sums(*np.nonzero(values), values[values > 0], 5)
    assert sums.tolist() == [values[query].sum(axis=0).tolist() for query in queries]


def test_shared_partial_sums_are_computed_once():
    preamble = list(range(30))
    topics = [list(range(30 + 10 * i, 40 + 10 * i)) for i in range(4)]
    queries = [Counter([*preamble, *topics[i % 4], 100 + i]) for i in range(40)]
    dag = SharingDag.mine(queries, 140)
    # Every term is read once. Each topic is added to the preamble once, and each query reuses one of those partial sums.
    assert dag.n_additions == (30 + 4 * 10 + 40) + 4 * 2 + 40
    assert [len(nodes) for nodes, *_ in dag.levels] == [4, 40]


def test_ties_duplicates_and_edge_cases_match_brute_force_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "ITEM_BYTES_PER_BLOCK", 150_000)
    monkeypatch.setattr(search, "ACCUMULATOR_CELLS", 2000)
    rng = Random(0)
    texts = [
        f"The {generate_text(rng, rng.randrange(60), vocabulary=80)}"
        for _ in range(200)
    ]
    texts += [*[texts[0]] * 100, *EDGE_CASE_TEXTS, "ÉTÉ été_2023,x-Y"]
    rng.shuffle(texts)
    items = [f"the {generate_text(rng, 12, vocabulary=90)}" for _ in range(25)] + [
        *EDGE_CASE_TEXTS,
        "THE",
        "ÉtÉ y 2023",
        "absent",
    ]
    hits = search.ranked_search(
        documents(spark, texts).repartition(5), make_items_df(spark, items)
    )
    assert tuples(hits) == brute_force_search(texts, items)


def test_null_and_duplicate_ids(spark):
    docs = documents(spark, ["cat", "cat", "cat", "cat", "dog"], [None, 4, 4, 9, 1])
    hits = search.ranked_search(
        docs, make_items_df(spark, ["cat", "cat", "dog"], [1, 1, None]), n_results=4
    )
    assert tuples(hits, "item_id", "rank", "doc_id") == [
        (None, 1, 1),
        (1, 1, 4),
        (1, 2, 4),
        (1, 3, 9),
        (1, 4, None),
    ]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["cat"]), (["cat"], []), ([None, "?"], ["cat"]), (["cat"], ["dog"])],
)
def test_returns_empty_result_when_nothing_matches(spark, texts, items):
    hits = search.ranked_search(documents(spark, texts), make_items_df(spark, items))
    assert hits.columns == ["item_id", "rank", "doc_id", "score"] and tuples(hits) == []


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_same_table(
        jobs.benchmark_matches(spark, sample).toArrow(),
        run_corpus_sql(sample, BENCHMARK_MATCHES_SQL),
    )
