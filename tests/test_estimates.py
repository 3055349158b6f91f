"""Tests that approximate aggregations stay within their documented error bounds."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest

from readingpacks.plans import estimates
from readingpacks.rules import THEMES
from tests.support import (
    form,
    group_rows,
    with_load_numbers,
    read_table,
    records,
    make_registers,
    run_statement,
    write_tables,
)


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write a synthetic dataset whose author and word cardinalities exceed the capacity of the sketches."""
    to_alpha = str.maketrans("0123456789", "abcdefghij")
    forms = (
        form(
            f"1-{n}",
            "01100",
            f"mot{n} rare{n} usuel{n % (n % 97 + 1)}".translate(to_alpha),
            published_at="2023-02-05",
        )
        for n in range(40_000)
    )
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        contributions=with_load_numbers(forms),
        **make_registers(Bourg=["01100"]),
    )


@pytest.fixture(params=["sample", "awkward", "crowd"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close(estimate, author_ids):
    exact = len(set(author_ids) - {None})
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_authors_per_district_within_error_bounds(spark, folder):
    links = group_rows(run_statement(folder, "district_links"), "postcode")
    themed = [
        row for row in run_statement(folder, "timed_contributions") if row["theme"]
    ]
    exact = group_rows(
        (row | link for row in themed for link in links[row["postcode"]]),
        "dept",
        "district",
        "theme",
    )
    estimated = group_rows(
        records(estimates.approx_district_authors(spark, folder)),
        "dept",
        "district",
        "theme",
    )
    assert estimated.keys() == exact.keys()
    for key, (row,) in estimated.items():
        assert row["n_rows"] == len(exact[key])
        assert_close(
            row["approx_authors"], (record["author_id"] for record in exact[key])
        )


def test_approx_authors_per_week_and_department_within_error_bounds(spark, folder):
    exact = defaultdict(set)
    for row in read_table(folder, "contributions"):
        try:
            day = date.fromisoformat((row["published_at"] or "")[:10])
        except ValueError:
            continue
        postcode = row["postcode"] or ""
        department = (
            postcode[: 2 if postcode < "97" else 3]
            if re.fullmatch("[0-9]{5}", postcode)
            else "none"
        )
        if row["author_id"] is not None:
            for key in product(
                (department, None), (day - timedelta(day.weekday()), None)
            ):
                exact[key].add(row["author_id"])
    estimated = group_rows(
        records(estimates.approx_author_rollup(spark, folder)),
        "department",
        "week_start",
    )
    assert estimated.keys() == exact.keys()
    for key, (row,) in estimated.items():
        assert_close(row["approx_authors"], exact[key])


def test_approx_length_quantiles_within_rank_error_bounds(spark, folder):
    times = group_rows(
        (
            row | {"theme": row["reference"][:1]}
            for row in run_statement(folder, "reading_times")
        ),
        "theme",
    )
    quantiles = records(estimates.approx_length_quantiles(spark, folder))
    expected_keys = product(
        sorted(times.keys() & set(THEMES)), (10, 25, 50, 75, 90, 99)
    )
    assert sorted((row["theme"], row["pct"]) for row in quantiles) == list(
        expected_keys
    )
    for row in quantiles:
        lengths, estimate = [
            record["weighted_words"] for record in times[row["theme"]]
        ], row["approx_words"]
        assert row["n_contributions"] == len(lengths) and estimate in lengths
        assert sum(length <= estimate for length in lengths) >= (
            row["pct"] - 0.5
        ) / 100 * len(lengths)
        assert sum(length < estimate for length in lengths) <= (
            row["pct"] + 0.5
        ) / 100 * len(lengths)


def test_approx_frequent_words_within_error_bounds(spark, folder):
    exact = defaultdict(Counter)
    for row in run_statement(folder, "classify_answers"):
        if row["kind"] == "free_text" and row["reference"][:1] in THEMES:
            exact[row["reference"][0]].update(
                re.findall(r"[^\W\d_]{4,}", row["answer"].lower())
            )
    estimated = group_rows(
        records(estimates.approx_frequent_words(spark, folder)), "theme"
    )
    assert estimated.keys() == {theme for theme, counts in exact.items() if counts}
    for theme, rows in estimated.items():
        counts, total = exact[theme], exact[theme].total()
        assert {row["word"] for row in rows} >= {
            word for word, n in counts.items() if n >= 0.002 * total
        }
        for row in rows:
            assert row["theme_words"] == total and counts[row["word"]] >= 0.001 * total
            assert abs(row["approx_count"] - counts[row["word"]]) <= 0.001 * total
