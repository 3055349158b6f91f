"""Streaming jobs produce the same result regardless of batching, input order and restarts."""

import re
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from readingpacks.functions.codes import PACK_DEPARTMENTS
from readingpacks.rules import DrawRules
from readingpacks.sources import catalog, store
from readingpacks.sources.catalog import Database
from readingpacks.sources.schemas import INPUT_SCHEMAS
from readingpacks.statements import load_statement
from readingpacks.streaming import activity, arrivals, selection
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    form,
    group_rows,
    with_load_numbers,
    read_table,
    records,
    scans_of,
    run_statement,
    stopping_at,
    tuples,
)

STREAMED_TABLES = ("contributions", "annotations", "export_records")


def append_batch(data_dir, table_name, rows):
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_with_crash_and_replay(
    job, spark, source_dir, tmp_path, output_table, **job_kwargs
):
    """Run the job after each of three shuffled batches, crashing the second run as it writes `output_table`."""
    data, out = tmp_path / "data", tmp_path / "out"
    tables = {name: read_table(source_dir, name) for name in INPUT_SCHEMAS}
    for name, rows in tables.items():
        Random(3).shuffle(rows)
        if name not in STREAMED_TABLES:
            append_batch(data, name, rows)

    def run_batch(batch_index):
        for name in STREAMED_TABLES:
            append_batch(data, name, tables[name][batch_index::3])
        return job(spark, data, out, **job_kwargs)

    run_batch(0)
    with stopping_at(f"/{output_table}/"):
        run_batch(1)
    return run_batch(2)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (arrivals.stream_ingest_exports, "rejected_records"),
        (arrivals.stream_annotated_answers, "annotated_answers"),
        (activity.stream_district_ranks, "live_ranks"),
        (activity.stream_hourly_submissions, "hourly_submissions"),
        (activity.stream_author_sessions, "author_sessions"),
        (selection.stream_quota_reached, "quota_status"),
    ],
)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(store, "MIN_PARTS_TO_COMPACT", 1)
    assert_matches_sql(
        run_with_crash_and_replay(job, spark, awkward, tmp_path, table),
        awkward,
        load_statement(job.__name__),
    )
    assert not (tmp_path / "out/streams/annotated_answers/state").exists()


@pytest.mark.parametrize(
    "job",
    [
        arrivals.stream_annotated_answers,
        activity.stream_district_ranks,
        activity.stream_hourly_submissions,
    ],
)
def test_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, awkward, tmp_path, job
):
    data, out = tmp_path / "data", tmp_path / "out"
    for name in INPUT_SCHEMAS:
        append_batch(
            data,
            name,
            read_table(awkward, name)[:: 2 if name in STREAMED_TABLES else 1],
        )
    job(spark, data, out)
    for commit_file in out.glob("streams/*/commits/*0*"):
        commit_file.unlink()
    for name in STREAMED_TABLES:
        append_batch(data, name, read_table(awkward, name)[1::2])
    assert_matches_sql(job(spark, data, out), awkward, load_statement(job.__name__))


def test_small_batch_pushes_reference_filter_down_to_history_scans(spark, tmp_path):
    data, out = tmp_path / "data", tmp_path / "out"
    forms = with_load_numbers(
        form(reference, None, "mot") for reference in ("1-'é\\", None, "1-2", "1-3")
    )
    for contributions, annotated_reference in (
        (forms[:3], "1-3"),
        (forms[3:], forms[0]["reference"]),
    ):
        append_batch(data, "contributions", contributions)
        append_batch(
            data,
            "annotations",
            [{"reference": annotated_reference, "question_id": "q1", "tag": "bus"}],
        )
        with scans_of(spark, "reference") as scans:
            matches_df = arrivals.stream_annotated_answers(spark, data, out)
    history_filters = [
        scan.partition("PushedFilters")[2] for scan in scans if "/arrived_" in scan
    ]
    assert history_filters and all(
        re.search(r"EqualTo\((batch_id|reference)|In\(reference", filters)
        for filters in history_filters
    )
    assert tuples(matches_df, "load_no") == [(1,), (4,)]


def test_incremental_sample_matches_single_run_sample(spark, awkward, tmp_path):
    rules = DrawRules(quota=5)
    sample_df = run_with_crash_and_replay(
        selection.stream_area_samples,
        spark,
        awkward,
        tmp_path,
        "area_samples",
        rules=rules,
    )
    assert tuples(sample_df) == tuples(
        selection.stream_area_samples(spark, awkward, rules=rules)
    )

    small_load_nos = {
        row["load_no"]
        for row in run_statement(awkward, "sized_contributions")
        if row["payload_chars"] < 50_000
    }
    eligible = (
        row | {"department": department}
        for row in run_statement(awkward, "timed_contributions")
        for department in PACK_DEPARTMENTS
        if row["theme"]
        and row["load_no"] in small_load_nos
        and (row["postcode"] or "").startswith(department)
    )
    candidates = group_rows(eligible, "department", "theme")
    sampled = group_rows(records(sample_df), "department", "theme")
    assert sampled.keys() == candidates.keys()
    for key, rows in sampled.items():
        eligible_refs, sampled_refs = (
            {row["reference"] for row in group} for group in (candidates[key], rows)
        )
        assert sampled_refs <= eligible_refs and len(sampled_refs) == min(
            5, len(eligible_refs)
        )
        assert sorted(row["slot"] for row in rows) == list(
            range(1, len(sampled_refs) + 1)
        )


def test_late_row_merges_two_sessions(spark, tmp_path):
    times = ["10:00:00", "11:00:00", "11:30:01", "10:30:00"]
    rows = with_load_numbers(
        form(f"{n}-1", author_id="a", published_at=f"2023-02-03 {time}")
        for n, time in enumerate(times, 1)
    )

    def get_sessions_after(batch):
        append_batch(tmp_path / "data", "contributions", batch)
        sessions_df = activity.stream_author_sessions(
            spark, tmp_path / "data", tmp_path / "out"
        )
        return [
            (str(start.time()), str(end.time()), n)
            for _, start, end, n, _ in tuples(sessions_df)
        ]

    assert get_sessions_after(rows[:3]) == [(time, time, 1) for time in times[:3]]
    assert get_sessions_after(rows[3:]) == [
        ("10:00:00", "11:00:00", 3),
        ("11:30:01", "11:30:01", 1),
    ]


def test_session_lookback_covers_days_outside_the_batch(spark, tmp_path):
    times = [datetime(2023, 2, 1, 23) + timedelta(minutes=30 * i) for i in range(120)]
    rows = with_load_numbers(
        form(f"1-{i % 100}", author_id="a", published_at=str(time))
        for i, time in enumerate(times)
    )
    for batch in (rows[:-1], rows[-1:]):
        append_batch(tmp_path / "data", "contributions", batch)
        with scans_of(spark, "first_time") as history_scans:
            sessions_df = activity.stream_author_sessions(
                spark, tmp_path / "data", tmp_path / "out"
            )
    assert tuples(sessions_df) == [("a", times[0], times[-1], 100, 1)]
    assert history_scans and all(
        "(day," in scan.partition("PushedFilters")[2] for scan in history_scans
    )


def test_streaming_a_stored_table_raises_descriptive_error(spark, tmp_path):
    Database(spark, tmp_path).table("contributions").create_if_missing()
    with pytest.raises(ValueError, match="stored table, which cannot be streamed"):
        activity.stream_author_sessions(spark, tmp_path)


def test_backlog_is_split_into_batches_and_undated_rows_are_quarantined(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog, "MAX_BYTES_PER_BATCH", 1)
    times = ("2023-02-03 10:59:59", "soon", "2023-02-03T10:00:00")
    for row in with_load_numbers(form("1-1", published_at=time) for time in times):
        append_batch(tmp_path / "data", "contributions", [row])
    hourly_df = activity.stream_hourly_submissions(
        spark, tmp_path / "data", tmp_path / "out"
    )
    undated_table = Database(spark, tmp_path / "out").table("undated_submissions")
    assert tuples(hourly_df, "n_rows", "n_references") == [(2, 1)]
    assert (
        tuples(undated_table.read()) == [(2, "1-1", "soon")]
        and len(undated_table.versions.current()) == 3
    )
