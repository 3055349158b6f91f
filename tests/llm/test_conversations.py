"""Tests that conversation repair minimises cost and breaks ties by audit string. All chat turns are synthetic."""

from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from readingpacks.llm import conversations, jobs
from readingpacks.llm.conversations import repair_conversations, summarize_repairs
from readingpacks.llm.least_paths import ShortestPaths
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.repairs import expected_repair_report
from tests.support import largest_task_share, read_table, records, tuples

FIELDS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def make_turns_df(spark, rows):
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(FIELDS.items())
    }
    return spark.createDataFrame(with_conflicting_columns(columns))


def collect_by_conversation(report_df) -> dict:
    return {conv_id: tuple(values) for conv_id, *values in tuples(report_df)}


def assert_matches_reference(repairs_df, rows):
    assert collect_by_conversation(
        summarize_repairs(repairs_df)
    ) == expected_repair_report([dict(zip(FIELDS, row)) for row in rows])


@pytest.mark.parametrize("seed", range(20))
def test_shortest_path_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n_steps, start_state, end_state = rng.integers(1, 7), *rng.integers(3, size=2)
    costs = rng.integers(2, size=(n_steps, 3, 3))
    labels = rng.random((n_steps, 3, 3)).argsort(axis=2)

    def get_cost_and_labels(states: tuple) -> tuple:
        edges = np.arange(n_steps), states[:-1], states[1:]
        return costs[edges].sum(), labels[edges].tolist()

    expected_path = min(
        (
            (start_state, *middle, end_state)
            for middle in product(range(3), repeat=n_steps - 1)
        ),
        key=get_cost_and_labels,
    )
    from_states, to_states = ShortestPaths(
        costs, labels, np.array([0, n_steps]), np.array([end_state])
    ).states(np.array([start_state]))
    assert (*from_states, to_states[-1]) == expected_path


def test_repairs_and_summarizes_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Why?"),
        (1, 5, "user", "Well"),
    ]
    repairs_df = repair_conversations(make_turns_df(spark, rows))
    assert tuples(repairs_df, "place", "fault", "edits", "cost") == [
        (0, None, "K", 0),
        (1, None, "K", 0),
        (2, "duplicate", "D", 4),
        (3, "truncated", "R", 6),
    ]
    digests = (
        sha256(text).hexdigest()
        for text in (b"system:Be brief.\nuser:Why?\nassistant:Well", b"")
    )
    assert tuples(
        summarize_repairs(
            repairs_df, make_turns_df(spark, [*rows, (2, 0, "user", "Lost.")])
        )
    ) == [
        (1, 2, 0, 1, 1, 2, 10, "KKDR", next(digests)),
        (2, 0, 0, 0, 0, 0, 0, "", next(digests)),
    ]


def test_insertions_are_attached_to_adjacent_turn(spark):
    repairs_df = repair_conversations(
        make_turns_df(spark, [(1, 0, "assistant", "Yes."), (1, 1, "user", "And?")])
    )
    assert [
        (row["edits"], row["repaired"]) for row in records(repairs_df.orderBy("place"))
    ] == [
        ("IK", [{"role": "user", "text": ""}, {"role": "assistant", "text": "Yes."}]),
        ("KI", [{"role": "user", "text": "And?"}, {"role": "assistant", "text": ""}]),
    ]


def test_all_conversations_up_to_three_turns_match_reference(spark):
    turn_types = list(
        product(("system", "user", "assistant", "tool"), ("Turn {}.", "Turn {}", " "))
    )
    sequences = [
        sequence
        for length in (1, 2, 3)
        for sequence in product(turn_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, sequence in enumerate(sequences)
        for turn, (role, text) in enumerate(sequence)
    ]
    assert_matches_reference(repair_conversations(make_turns_df(spark, rows)), rows)


def random_turns(rng: Random, conv_id: int | None, n_turns: int) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "User", "usager", "", None]
    texts = [
        *(f"Turn {i}{ending}" for i in range(n_turns) for ending in (".", "?\n", "")),
        *EDGE_CASE_TEXTS[:-1],
    ]
    turn_numbers = [None, *range(-3, 2 * n_turns)]
    return [
        (conv_id, *map(rng.choice, (turn_numbers, roles, texts)))
        for _ in range(n_turns)
    ]


def test_edge_case_rows_match_reference(spark):
    rng = Random(1)
    rows = [
        row
        for conv_id in (None, *range(400))
        for row in random_turns(rng, conv_id, rng.randint(1, 25))
    ]
    rows += [*rows[:50], (3, 2, "user", EDGE_CASE_TEXTS[-1]), (-1, None, None, None)]
    assert_matches_reference(repair_conversations(make_turns_df(spark, rows)), rows)


def test_long_conversations_are_split_across_tasks_in_nested_blocks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(conversations, "STEPS_PER_BLOCK", 8)
    monkeypatch.setattr(conversations, "BLOCKS_PER_BAND", 10)
    rng = Random(2)
    turn_counts = {None: 70, 0: 300, **{conv_id: conv_id for conv_id in range(1, 26)}}
    rows = [
        row
        for conv_id, n_turns in turn_counts.items()
        for row in random_turns(rng, conv_id, n_turns)
    ]
    rows += [(0, 7, "user", "Again.")] * 100
    repairs_df = repair_conversations(make_turns_df(spark, rows).repartition(4))
    assert_matches_reference(repairs_df, rows)
    assert largest_task_share(repairs_df, "conv_id = 0") < 1 / 3


def test_cost_tie_across_all_blocks_is_broken_by_smallest_audit_string(spark):
    n_pairs = 50_000
    columns = "0L AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text"
    (report,) = records(
        summarize_repairs(
            repair_conversations(spark.range(2 * n_pairs + 1).selectExpr(*columns))
        )
    )
    # One assistant turn must be inserted, and the cost is the same after any user turn.
    lines = [
        "user:0.",
        "assistant:",
        *(f"user:{2 * i + 1}.\nassistant:{2 * i + 2}." for i in range(n_pairs)),
    ]
    assert (report["cost"], report["audit"]) == (
        3 * (n_pairs + 1),
        "KI" + "KR" * n_pairs,
    )
    assert report["repaired_sha256"] == sha256("\n".join(lines).encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert (
        tuples(summarize_repairs(repair_conversations(make_turns_df(spark, [])))) == []
    )


def test_sample_conversations_match_reference(spark, sample):
    assert collect_by_conversation(
        jobs.conversation_report(spark, sample)
    ) == expected_repair_report(read_table(sample, "conversations"))
