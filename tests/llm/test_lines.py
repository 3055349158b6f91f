"""Tests that line deduplication keeps a line only in the first document containing it, regardless of batching."""

from random import Random

import pytest

from readingpacks.llm import jobs, lines
from readingpacks.llm.statements import REPEATED_LINE_REPORT_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    run_corpus_sql,
    documents,
    ascii_lower,
)
from tests.support import assert_same_table, stopping_at, tuples


def expected_cleaned_rows(texts: list) -> list[tuple]:
    first_doc_ids, result = {}, []
    for doc_id, text in enumerate(texts):
        keyed_lines = [
            (line, ascii_lower(line.strip(" \t\n\v\f\r")))
            for line in (text or "").split("\n")
        ]
        retained_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(keyed_lines),
                len(keyed_lines) - len(retained_lines),
            )
        )
    return result


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    boundary_lines = [
        "",
        "nine char",
        "ten  chars",
        "\tTEN  chars \r",
        "ten  chars\xa0",
    ]
    boundary_lines += ["😀" * 9, "😀" * 10, "É" * 10, "é" * 10]
    numbered_lines = (f"line number {rng.randrange(40)}" for _ in range(90))
    lines_per_doc = (
        rng.choices(boundary_lines + [line] * 4, k=rng.randrange(6))
        for line in numbered_lines
    )
    return [
        *map("\n".join, lines_per_doc),
        *EDGE_CASE_TEXTS * 2,
        "the same long line\n" * 20_000,
        "The same long line\n" * 20_000,
    ]


def test_deduplicates_lines_across_corpus(spark, texts, as_if_large):
    actual = lines.drop_repeated_lines(documents(spark, texts))
    assert tuples(actual) == expected_cleaned_rows(texts)
    assert_no_python_or_cross_join(actual)


def test_batches_are_compacted_by_level_and_idempotent(spark, texts, tmp_path):
    def open_index() -> lines.LineIndex:
        return lines.LineIndex(
            spark, str(tmp_path / "the user's index"), fanout=2, n_buckets=3
        )

    def ingest_and_verify(batch_id: int) -> None:
        ids = range(20 * batch_id, 20 * batch_id + 20)
        actual = open_index().deduplicate(
            documents(spark, [texts[doc_id] for doc_id in ids], ids), batch_id
        )
        assert tuples(actual) == expected_cleaned_rows(texts)[ids.start : ids.stop]

    ingest_and_verify(0)
    with stopping_at("level1-batches0to1"):
        ingest_and_verify(1)
    for batch_id in (1, 2, 3, 4, 2):
        ingest_and_verify(batch_id)
    assert open_index().runs() == [(2, 0, 3, 3), (0, 4, 4, 3)]
    assert len(open_index().obsolete()) == 6

    older_run, newer_run = map(open_index().read, open_index().runs())
    plan = (
        newer_run.join(older_run.hint("merge"), ["high", "low"], "left_anti")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_null_and_duplicate_ids(spark):
    line = "a long enough line"
    actual = lines.drop_repeated_lines(
        documents(spark, [line] * 5, [None, 4, 4, 6, 6]), n_batches=1
    )
    assert tuples(actual) == [(None, line, 1, 0), (4, line, 1, 0), (6, "", 1, 1)]


def test_empty_input(spark):
    assert tuples(lines.drop_repeated_lines(documents(spark, []))) == []


def test_sample_corpus_matches_reference_sql(spark, sample):
    assert_same_table(
        jobs.repeated_line_report(spark, sample).toArrow(),
        run_corpus_sql(sample, REPEATED_LINE_REPORT_SQL),
    )
