"""Tests for the generic scaling utilities, checked against brute-force results."""

from collections import Counter
from itertools import combinations, permutations
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, explode, floor, lit, repeat, when

from readingpacks.operators.corpus import get_current_forms
from readingpacks.scale import joins, sampling
from readingpacks.scale.components import connected_components
from readingpacks.scale.flow import max_bipartite_flow
from readingpacks.scale.joins import Salting, broadcast_if_small, checkpoint_and_measure
from readingpacks.scale.lineage import ScratchSpace, checkpoint, get_checkpoint_dir
from readingpacks.scale.ranking import number_rows, top_n_per_group
from readingpacks.scale.sampling import (
    sample_distinct_positions,
    draw_independent_samples,
    lot,
    allocate_queue_positions,
    assign_random_positions,
)
from tests.support import (
    group_rows,
    largest_task_share,
    lowered_thresholds,
    records,
    settings,
    tuples,
)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def make_skewed_df(spark, n_rows):
    return spark.range(n_rows).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    )


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda name, default: checkpoint_dir),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", None))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        (file,) = (
            Path(uri.removeprefix("file:"))
            for uri in scratch.stage(spark.range(1).coalesce(1)).inputFiles()
        )
        assert file.exists()
    assert (
        not file.exists()
        and Path(get_checkpoint_dir(spark).removeprefix("file:")).exists()
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    small_df = spark.range(100).withColumn("text", lit("x"))
    large_df = small_df.withColumn("text", repeat("text", 1000))
    assert "BroadcastHashJoin" in get_query_plan(
        spark.range(10**9).join(broadcast_if_small(small_df), "id"), capsys
    )
    assert "Broadcast" not in get_query_plan(
        spark.range(10**9).join(broadcast_if_small(large_df), "id"), capsys
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, as_if_large, how
):
    skewed_df = make_skewed_df(spark, 3000).union(
        spark.createDataFrame([(-1, None)], "id long, key long")
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (99, "d"), (None, "e")], "key long, name string"
    )
    salted_df = Salting(skewed_df, ["key"]).join(skewed_df, lookup_df, "id", how)
    assert tuples(salted_df) == tuples(skewed_df.join(lookup_df, "key", how))
    assert largest_task_share(salted_df, "key = 0") < 1 / 4


def test_lookup_is_salted_only_when_too_large_to_broadcast(spark, capsys):
    skewed_df = make_skewed_df(spark, 3000)
    lookup = checkpoint_and_measure(
        spark.createDataFrame([(0, "a"), (99, "b")], "key long, name string")
    )
    expected = tuples(skewed_df.join(lookup.rows, "key", "left"))
    salting = Salting(skewed_df, ["key"])
    unsalted_df = salting.look_up(skewed_df, lookup, "id", "left")
    assert tuples(unsalted_df) == expected and "_salt" not in get_query_plan(
        unsalted_df, capsys
    )
    with lowered_thresholds(spark):
        salted_df = salting.look_up(skewed_df, lookup, "id", "left")
        assert tuples(salted_df) == expected
        assert largest_task_share(salted_df, "key = 0") < 1 / 4


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group(spark, threshold):
    df = make_skewed_df(spark, 600)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_rows = tuples(
            top_n_per_group(df, ["key"], [desc("id")], 5, "place"), "key", "place", "id"
        )
    assert top_rows == [
        (key, rank, row_id)
        for key, group in sorted(group_rows(records(df), "key").items())
        for rank, row_id in enumerate(
            sorted((row["id"] for row in group), reverse=True)[:5], 1
        )
    ]


def test_top_n_per_group_limits_rows_before_shuffle(spark, capsys):
    assert "row_number(), 5, Partial" in get_query_plan(
        top_n_per_group(make_skewed_df(spark, 600), ["key"], ["id"], 5, "place"), capsys
    )


def test_row_numbers_are_consecutive_across_bands(spark):
    df = make_skewed_df(spark, 600)
    numbered_df = number_rows(
        df, ["key"], floor((col("id") - 300) / 64), ["id"], "number"
    )
    assert tuples(numbered_df, "key", "number", "id") == [
        (key, row_number, row["id"])
        for key, group in sorted(group_rows(records(df), "key").items())
        for row_number, row in enumerate(group, 1)
    ]


def test_sample_distinct_positions_is_uniform(spark):
    samples_df = spark.range(10_000).select(
        sample_distinct_positions(lit(5), lit(3), lot(1, "test", "id")).alias("drawn")
    )
    frequencies = Counter(tuple(sorted(row["drawn"])) for row in records(samples_df))
    assert set(frequencies) == set(combinations(range(1, 6), 3))
    assert all(880 < frequency < 1120 for frequency in frequencies.values())


@pytest.mark.parametrize(
    ("size", "n", "expected"), [(0, 3, []), (3, 0, []), (2, 5, [1, 2])]
)
def test_sample_distinct_positions_handles_empty_and_oversized_samples(
    spark, size, n, expected
):
    assert (
        sorted(
            spark.range(1)
            .select(sample_distinct_positions(lit(size), lit(n), lit(1)))
            .first()[0]
        )
        == expected
    )


def test_samples_are_independent_and_uniform_across_unequal_groups(spark):
    group_col = (
        when(col("id") < 1, 0)
        .when(col("id") < 4, 1)
        .when(col("id") < 10, 2)
        .otherwise(3)
    )
    eligibility_df = spark.range(3000).select(
        col("id").alias("taker"), explode(lit([0, 1, 2, 9])).alias("group")
    )
    samples_df = draw_independent_samples(
        spark.range(15).withColumn("group", group_col),
        ["group"],
        eligibility_df,
        ["taker"],
        2,
        seed=1,
    )
    consumer_samples = group_rows(
        sorted(records(samples_df), key=lambda row: row["place"]), "taker"
    ).values()
    frequencies = Counter(
        tuple(row["id"] for row in sample_rows) for sample_rows in consumer_samples
    )
    assert (
        set(frequencies) == set(permutations(range(10), 2))
        and frequencies.total() == 3000
    )
    assert (
        sum((n - 3000 / 90) ** 2 / (3000 / 90) for n in frequencies.values()) < 136
    ), "chi-squared at 0.1%"


def test_samples_from_large_group_rarely_overlap_within_or_across_calls(spark):
    items_df = spark.range(100_000).withColumn("group", lit(0))
    eligibility_df = spark.range(20).toDF("who").withColumn("group", lit(0))
    first, second = (
        tuples(
            draw_independent_samples(
                items_df,
                ["group"],
                eligibility_df.filter(predicate),
                ["who"],
                25,
                seed=1,
            ),
            "id",
        )
        for predicate in ("who < 10", "who >= 10")
    )
    assert len(first + second) == 500 and len(set(first + second)) > 490


def test_random_positions_match_with_and_without_banding(spark, monkeypatch):
    items = checkpoint_and_measure(make_skewed_df(spark, 600))
    sort_key = lot(1, "test", "id")
    all_rows = tuples(
        assign_random_positions(items, ["key"], sort_key), "position", "key", "id"
    )
    monkeypatch.setattr(sampling, "ROWS_PER_BAND", 5)
    assert (
        tuples(
            assign_random_positions(items, ["key"], sort_key), "position", "key", "id"
        )
        == all_rows
    )
    leading_rows = set(
        tuples(
            assign_random_positions(items, ["key"], sort_key, n_needed=3),
            "position",
            "key",
            "id",
        )
    )
    assert {row for row in all_rows if row[0] <= 3} <= leading_rows < set(all_rows)


def test_allocates_in_queue_order_until_pool_is_exhausted(spark):
    items_df = spark.range(40).withColumn("deck", col("id") % 4)
    requests_df = spark.createDataFrame(
        [(0, "a", 4), (0, "b", 4), (0, "c", 4), (0, "d", 4), (1, "a", 1), (7, "a", 1)],
        "deck long, taker string, n_wanted long",
    )
    pool_df = assign_random_positions(
        checkpoint_and_measure(items_df), ["deck"], lot(1, "test", "id")
    )
    allocations = records(
        allocate_queue_positions(requests_df, ["deck"], ["taker"]).join(
            pool_df, ["deck", "position"]
        )
    )
    assert Counter((row["deck"], row["taker"]) for row in allocations) == {
        (0, "a"): 4,
        (0, "b"): 4,
        (0, "c"): 2,
        (1, "a"): 1,
    }
    assert len({row["id"] for row in allocations}) == len(allocations)


def test_connected_components_of_long_chain_star_and_self_loop(spark, as_if_large):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    star = [("hub", f"s{i}") for i in range(60)]
    edges = [*chain, *star, ("alone", "alone")]
    Random(1).shuffle(edges)
    labels = records(
        connected_components(spark.createDataFrame(edges, "a string, b string"))
    )
    components = {
        frozenset(row["node"] for row in group)
        for group in group_rows(labels, "component").values()
    }
    assert components == {
        frozenset(sum(subgraph, ())) for subgraph in (chain, star, [("alone",)])
    }
    assert len(labels) == 263


@hypothesis_settings(database=None, deadline=None, max_examples=300)
@given(
    stock=st.fixed_dictionaries({supplier: st.integers(0, 7) for supplier in "pqrst"}),
    suppliers_of=st.dictionaries(
        st.sampled_from("ABCDEF"), st.lists(st.sampled_from("pqrst"), unique=True)
    ),
    capacity=st.integers(1, 5),
)
def test_max_flow_is_feasible_and_equals_min_cut(stock, suppliers_of, capacity):
    flows = max_bipartite_flow(stock, suppliers_of, capacity)
    outflow, inflow = Counter(), Counter()
    for (supplier, consumer), amount in flows.items():
        assert amount > 0 and supplier in suppliers_of[consumer]
        outflow[supplier] += amount
        inflow[consumer] += amount
    assert outflow <= Counter(stock) and max(inflow.values(), default=0) <= capacity
    assert outflow.total() == min(
        capacity * (len(suppliers_of) - size)
        + sum(map(stock.get, set().union(*map(suppliers_of.get, consumers))))
        for size in range(len(suppliers_of) + 1)
        for consumers in combinations(suppliers_of, size)
    )


def count_shuffled_rows(df, column):
    """Execute the query and count the rows written by shuffles whose schema includes the given column."""
    df.collect()

    def count_in_subtree(node):
        children = node.children()
        child_total = sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        return child_total + (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def test_shuffles_only_required_text_without_broadcast(spark, as_if_large):
    columns = (
        "id AS load_no",
        "if(id < 7000, 'hot', string(id)) AS reference",
        "string(-id) AS text",
    )
    texts_df = checkpoint(spark.range(20_000).selectExpr(*columns))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fetched_df = checkpoint_and_measure(
            spark.range(0, 20_000, 100).toDF("load_no")
        ).fetch(texts_df, "load_no")
        assert 200 <= count_shuffled_rows(fetched_df, "text") < 400
        assert tuples(fetched_df, "load_no") == [
            (load_no,) for load_no in range(0, 20_000, 100)
        ]

        latest_df = get_current_forms(texts_df, "text")
        assert 0 < count_shuffled_rows(latest_df, "text") < 50
        assert tuples(latest_df, "load_no") == [
            (load_no,) for load_no in range(6999, 20_000)
        ]
