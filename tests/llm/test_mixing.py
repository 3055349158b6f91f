"""Tests that mixing follows the earliest-deadline-first (EDF) schedule and stays within one block of the target weights."""

import heapq
from collections import Counter
from fractions import Fraction
from itertools import count
from math import ceil, floor
from random import Random

import pytest

from readingpacks.llm import deadlines, jobs, mixing
from readingpacks.scale.lineage import ScratchSpace
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_no_python_or_cross_join, documents
from tests.support import group_rows, records, tuples


def simulate_schedule(shares: dict, n_blocks: dict) -> list:
    """Return the source for each EDF slot, stopping when the scheduled source has no blocks left."""
    scheduled_counts, order = Counter(), []
    for slot in count():
        released = [
            source
            for source, share in shares.items()
            if floor(scheduled_counts[source] / share) <= slot
        ]
        source = min(
            released,
            key=lambda source: ceil((scheduled_counts[source] + 1) / shares[source]),
        )
        if scheduled_counts[source] == n_blocks[source]:
            return order
        scheduled_counts[source] += 1
        order.append(source)


def simulate_schedule_with_heaps(weights: dict, n_blocks: dict) -> list:
    """Simulate the EDF schedule with two heaps to handle many sources. Break ties by higher weight, then by name."""
    total_weight = sum(weights.values())
    order = []
    ready = []
    waiting = sorted((0, source, 0) for source in weights)
    for slot in count():
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(
                ready,
                (
                    -(-(block + 1) * total_weight // weights[source]),
                    -weights[source],
                    source,
                    block,
                ),
            )
        *_, source, block = heapq.heappop(ready)
        if block == n_blocks[source]:
            return order
        order.append(source)
        heapq.heappush(
            waiting, ((block + 1) * total_weight // weights[source], source, block + 1)
        )


def collect_source_order(mixed) -> list:
    return [
        source
        for _, source in tuples(
            mixed.filter("selected").select("slot", "document.source").distinct()
        )
    ]


def corpus(spark, sizes: dict):
    sources = list(Counter(sizes).elements())
    return documents(spark, [""] * len(sources), sources=sources)


def test_skewed_weights_follow_edf_schedule(spark):
    weights = {"hot": 0.55, "a": 0.2, "b": 0.1, None: 0.05, "c": 0.05, "d": 0.05}
    sizes = {"hot": 900, "a": 200, "b": 101, None: 60, "c": 70, "d": 55}
    mixed = mixing.mix_sources(corpus(spark, sizes), weights, docs_per_block=2)
    assert_no_python_or_cross_join(mixed)
    rows = records(mixed)
    assert len({row["position"] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    shares = {source: Fraction(str(weight)) for source, weight in weights.items()}
    order = simulate_schedule(
        shares, {source: ceil(size / 2) for source, size in sizes.items()}
    )
    assert {
        (row["slot"], row["document"]["source"]) for row in rows if row["selected"]
    } == set(enumerate(order))
    for length in range(len(order) + 1):
        scheduled_counts = Counter(order[:length])
        assert all(
            abs(scheduled_counts[source] - share * length) < 1
            for source, share in shares.items()
        )


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = corpus(spark, {"a": 40, "b": 40})
    baseline, repartitioned, reseeded = (
        tuples(
            mixing.mix_sources(df, {"a": 1, "b": 3}, 1, seed),
            "position",
            "document.doc_id",
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_edge_case_rows_and_sources(spark):
    sources = ["a", "a", "a", "unweighted", "unnamed", None]
    docs = documents(spark, EDGE_CASE_TEXTS, [None, 1, 1, 2, 3, 4], sources)
    rows = records(
        mixing.mix_sources(docs, {"a": 3, "absent": 9, "unweighted": 0, ...: 2}, 1)
    )
    assert sorted(map(repr, (row["document"] for row in rows))) == sorted(
        map(repr, records(docs))
    )
    assert sorted(row["slot"] for row in rows if row["selected"]) == [0, 1, 2, 3, 4]
    assert [
        (row["document"]["doc_id"], row["slot"]) for row in rows if not row["selected"]
    ] == [(2, None)]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        records(mixing.mix_sources(docs, mixing.compute_tempered_weights(docs))) == []
    )


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1e-6}, {"a": 2**0.5, "b": 1e-9 / 3}])
def test_weights_are_exact_for_small_corpus(spark, weights):
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    for row in records(mixing.mix_sources(corpus(spark, {"a": 5, "b": 5}), weights, 1)):
        share = exact_weights[row["document"]["source"]] / sum(exact_weights.values())
        assert (row["release"], row["deadline"]) == (
            floor(row["block"] / share),
            ceil((row["block"] + 1) / share),
        )
        assert row["release"] <= row["slot"] < row["deadline"]


def test_schedule_is_exact_for_last_blocks_of_fifty_billion_documents(spark):
    n_docs = 5 * 10**10
    weights = {"a": 6_249_999_999, "b": 1_250_000_003}
    sizes = spark.createDataFrame(
        [("a", n_docs), ("b", 10**10)], "stream string, count long"
    )
    streams = mixing._scale_weights_to_integers(
        sizes, spark.createDataFrame(weights.items(), "stream string, weight string")
    )
    last_band = streams.rows.filter("stream = 'a'").selectExpr(
        "*", "count - 16 AS offset", "16 AS size"
    )
    with ScratchSpace(spark) as scratch:
        blocks = records(
            mixing._schedule_blocks(last_band, streams, 8, scratch).filter(
                "stream = 'a'"
            )
        )
    share = Fraction(weights["a"], sum(weights.values()))
    assert sorted((row["block"], row["slot"], row["deadline"]) for row in blocks) == [
        (block, floor(block / share), ceil((block + 1) / share))
        for block in range(n_docs // 8 - 2, n_docs // 8 + 1)
    ]


def test_tempering_downweights_only_large_sources(spark):
    docs = corpus(spark, {"hot": 400, "a": 60, "b": 36, "tiny": 2, None: 2})
    weights = dict(tuples(mixing.compute_tempered_weights(docs, docs_per_block=1)))
    assert weights == {"hot": 200, "a": 60, "b": 36, "tiny": 2, None: 2}


def test_sources_below_mean_size_are_fully_selected_regardless_of_tree_split(
    spark, monkeypatch
):
    sizes = {"hot": 900, "a": 59, "b": 37, "c": 23, None: 19}
    docs = corpus(spark, sizes)

    def collect_mixture() -> list:
        mixed = mixing.mix_sources(
            docs,
            mixing.compute_tempered_weights(docs, docs_per_block=2),
            docs_per_block=2,
        )
        return tuples(
            mixed,
            "document.source",
            "selected",
            "document.doc_id",
            "position",
            "release",
            "deadline",
        )

    unsplit_rows = collect_mixture()
    monkeypatch.setattr(deadlines, "LEVELS_AT_THE_BASE", 3)
    rows = collect_mixture()
    selected_counts = Counter(source for source, selected, *_ in rows if selected)
    assert (
        selected_counts == {**sizes, "hot": selected_counts["hot"]}
        and selected_counts["hot"] < sizes["hot"] / 2
    )
    assert rows == unsplit_rows


def test_rare_sources_are_fully_selected_and_do_not_truncate_mixture(spark):
    sizes = {"a": 400, "b": 400, "c": 400, "rare": 5, None: 2}
    docs = corpus(spark, sizes)
    rows = records(
        mixing.mix_sources(docs, mixing.compute_tempered_weights(docs, exponent=1))
    )
    assert (
        Counter(row["document"]["source"] for row in rows if row["selected"]) == sizes
    )
    assert len({row["position"] for row in rows}) == len(rows)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


def test_five_thousand_sources_stay_within_one_block_of_target_at_every_slot(spark):
    rng = Random(0)
    sizes = {f"s{i}": rng.choice([1, 1, 1, 2, 3, 7, 40]) for i in range(4999)} | {
        "hot": 20_000
    }
    docs = corpus(spark, sizes).select("doc_id", "source")
    weights_df = mixing.compute_tempered_weights(docs, docs_per_block=2)
    order = collect_source_order(mixing.mix_sources(docs, weights_df, docs_per_block=2))
    weights = dict(tuples(weights_df))
    assert order == simulate_schedule_with_heaps(
        weights, {source: ceil(size / 2) for source, size in sizes.items()}
    )

    # A source's lag peaks just before it is scheduled or at the end, and its lead peaks just after it is scheduled.
    scheduled_counts = Counter()
    total_weight = sum(weights.values())
    for slot, source in enumerate(order):
        assert (
            slot * weights[source]
            < (scheduled_counts[source] + 1) * total_weight
            < (slot + 1) * weights[source] + total_weight
        )
        scheduled_counts[source] += 1
    assert all(
        abs(scheduled_counts[source] * total_weight - len(order) * weights[source])
        < total_weight
        for source in sizes
    )
    by_size = group_rows(
        (
            {"size": size, "served": scheduled_counts[source]}
            for source, size in sizes.items()
        ),
        "size",
    )
    assert all(len({row["served"] for row in group}) == 1 for group in by_size.values())


@pytest.mark.parametrize(
    ("parts", "levels", "jobs_per_band"),
    [
        ([7], 1, 1000),
        ([40, 30, 20, 6, 2, 1, 1], 3, 1000),
        ([300 // rank**2 + 1 for rank in range(1, 30)], 1, 1000),
        (Random(0).choices([1, 2, 3, 5, 17, 60], k=40), 4, 1000),
        ([3, 2, 2, 1, 1, 1, 1, 1], 2, 5),
    ],
)
def test_schedule_split_into_tiers_and_bands_matches_edf(
    spark, monkeypatch, parts, levels, jobs_per_band
):
    monkeypatch.setattr(deadlines, "LEVELS_AT_THE_BASE", levels)
    monkeypatch.setattr(deadlines, "JOBS_PER_BAND", jobs_per_band)
    sizes = {f"{i:02d}": size for i, size in enumerate(sorted(parts, reverse=True))}
    expected = simulate_schedule(
        {source: Fraction(size, sum(parts)) for source, size in sizes.items()}, sizes
    )
    assert (
        collect_source_order(mixing.mix_sources(corpus(spark, sizes), sizes, 1))
        == expected
        == simulate_schedule_with_heaps(sizes, sizes)
    )


def test_documents_are_shuffled_once_when_weights_are_too_large_to_broadcast(
    spark, as_if_large
):
    weight_rows = [("a", 1.0), ("a", 1.0), (None, 1.0), ("b", None), ("absent", 5.0)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    mixed = mixing.mix_sources(corpus(spark, {"a": 4, None: 4, "b": 1}), weights_df, 1)
    assert collect_source_order(mixed) == ["a", "a", None] * 2
    plan = spark._jvm.PythonSQLUtils.explainString(
        mixed._jdf.queryExecution(), "formatted"
    ).split("\n\n")
    assert sum(") Exchange" in node and "document" in node for node in plan) == 1


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="weight"):
        mixing.mix_sources(documents(spark, []), {"a": -1})


def test_sample_corpus_is_balanced_and_fully_selected(spark, sample):
    rows = records(jobs.source_mixture(spark, sample))
    assert len({row["doc_id"] for row in rows if row["selected"]}) == len(rows) == 1000
    assert len({row["source"] for row in rows if row["slot"] < 20}) == 20
