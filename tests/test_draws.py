"""Tests that validate random allocations against a plain Python implementation of the draw rules."""

from collections import Counter, defaultdict

import pytest

from readingpacks.plans import draws, packs
from readingpacks.rules import THEMES, DrawRules
from tests.support import (
    form,
    group_rows,
    with_load_numbers,
    read_table,
    records,
    make_registers,
    run_statement,
    tuples,
    write_tables,
)


class ExpectedDrawInputs:
    """Targets and candidate pools for a draw, computed without Spark."""

    def __init__(self, folder, with_ledger=False):
        self.postcode_of = {
            row["reference"]: row["postcode"]
            for row in run_statement(folder, "drawable_contributions")
        }
        mailing_list = sorted(
            run_statement(folder, "recipient_mailing_list"),
            key=lambda row: row["list_no"],
        )
        self.recipients = [row["target_id"] for row in mailing_list]
        self.areas = {
            row["target_id"]: row["department"]
            for row in run_statement(folder, "areas")
        }
        versions = read_table(folder, "contributions")
        self.with_authors = {
            row["postcode"] for row in versions if row["author_id"] is not None
        }
        self.links = defaultdict(set)
        self.held = defaultdict(set)
        self.by_prefix = defaultdict(set)
        for row in run_statement(folder, "recipient_links"):
            self.links[row["target_id"]].add(row["postcode"])
        for row in (
            run_statement(folder, "assigned_contributions") if with_ledger else ()
        ):
            self.held[row["target_id"], row["theme"]].add(row["reference"])
        self.pool = {
            theme: {
                reference for reference in self.postcode_of if reference[0] == theme
            }
            for theme in THEMES
        }
        for reference, postcode in self.postcode_of.items():
            for length in range(1, len(postcode or "") + 1):
                self.by_prefix[postcode[:length], reference[0]].add(reference)

    def local(self, target, theme):
        return {
            reference
            for reference in self.pool[theme]
            if self.postcode_of[reference] in self.links[target]
        }

    def abroad(self, theme):
        postcodes = (
            (reference, self.postcode_of[reference]) for reference in self.pool[theme]
        )
        return {
            reference
            for reference, postcode in postcodes
            if postcode is not None and not "01" <= postcode <= "97"
        }

    def unheld(self, theme):
        return self.pool[theme].difference(*self.held.values())


def collect_chapters(df):
    """Group rows by (target, theme) in slot order, asserting that slots are consecutive from 1."""
    chapters = group_rows(
        sorted(records(df), key=lambda row: row["slot"]), "target_id", "theme"
    )
    assert all(
        [row["slot"] for row in rows] == list(range(1, len(rows) + 1))
        for rows in chapters.values()
    )
    return chapters


def take(rows, candidates, capacity, **expected):
    """Pop leading rows and return their references, which must be as many distinct candidates as capacity allows."""
    n = min(max(capacity, 0), len(candidates))
    popped_rows, rows[:n] = rows[:n], []
    references = {row["reference"] for row in popped_rows}
    assert len(references) == n and references <= candidates
    assert all(
        row[name] == value for row in popped_rows for name, value in expected.items()
    )
    return references


def check_recipient_tiers(chapters, inputs, quota):
    for theme in THEMES:
        slots_by_target = {
            target: chapters.pop((target, theme), []) for target in inputs.recipients
        }
        unassigned = inputs.unheld(theme)
        for target, rows in slots_by_target.items():
            assigned = inputs.held[target, theme]
            assert len(rows) == max(quota - len(assigned), 0)
            unassigned -= take(
                rows,
                inputs.local(target, theme) - assigned,
                len(rows),
                tier=1,
                is_local=True,
            )
        for target, rows in slots_by_target.items():
            if not inputs.links[target] & inputs.with_authors:
                unassigned -= take(
                    rows,
                    unassigned & inputs.abroad(theme),
                    len(rows),
                    tier=2,
                    is_local=False,
                )
        for rows in slots_by_target.values():
            unassigned -= take(rows, unassigned, len(rows), tier=3, is_local=False)
            assert all(
                (row["reference"], row["tier"], row["is_local"]) == (None, None, False)
                for row in rows
            )


def check_area_tiers(chapters, inputs, quota, lists_open_places):
    for area, department in inputs.areas.items():
        for theme in THEMES:
            rows, assigned = chapters.pop((area, theme), []), inputs.held[area, theme]
            local = inputs.by_prefix[area, theme]
            capacity = max(quota - len(assigned), 0)
            capacity -= len(take(rows, local - assigned, capacity, tier=1))
            capacity -= len(
                take(
                    rows,
                    inputs.by_prefix[department, theme] - local - assigned,
                    capacity,
                    tier=2,
                )
            )
            assert [row["reference"] for row in rows] == [None] * (
                capacity if lists_open_places else 0
            )


@pytest.fixture(params=["sample", "awkward"])
def case(request):
    """Return a data folder and draw rules with a quota that only some targets can meet."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param), DrawRules(
        quota=25 if request.param == "sample" else 8
    )


def test_district_allocation_follows_tier_order(spark, case):
    folder, rules = case
    chapters = collect_chapters(draws.allocate_by_district(spark, folder, rules))
    assert {row["tier"] for rows in chapters.values() for row in rows} >= {1, 2, 3}
    check_recipient_tiers(chapters, ExpectedDrawInputs(folder), rules.quota)
    assert not chapters


def test_area_allocation_falls_back_to_department_only(spark, case):
    folder, rules = case
    chapters = collect_chapters(draws.allocate_by_area(spark, folder, rules))
    check_area_tiers(
        chapters, ExpectedDrawInputs(folder), rules.quota, lists_open_places=False
    )
    assert not chapters


def test_top_up_fills_only_open_slots(spark, case):
    folder, rules = case
    chapters = collect_chapters(packs.top_up_ledger(spark, folder, rules=rules))
    inputs = ExpectedDrawInputs(folder, with_ledger=True)
    check_recipient_tiers(chapters, inputs, rules.quota)
    check_area_tiers(chapters, inputs, rules.quota, lists_open_places=True)
    assert not chapters


def test_mostly_local_allocation_respects_local_share(spark, case):
    folder, rules = case
    chapters = collect_chapters(draws.allocate_mostly_local(spark, folder, rules))
    inputs = ExpectedDrawInputs(folder)
    for target in inputs.recipients:
        for theme in THEMES:
            rows = chapters[target, theme]
            local = inputs.local(target, theme)
            n_local = len(take(rows, local, {25: 19, 8: 6}[rules.quota], is_local=True))
            take(
                rows, inputs.pool[theme] - local, rules.quota - n_local, is_local=False
            )
    assert not any(chapters.values())


def test_exclusive_draw_allocates_in_mailing_list_order(spark, case):
    folder, rules = case
    chapters = collect_chapters(draws.exclusive_draw(spark, folder, rules))
    inputs = ExpectedDrawInputs(folder, with_ledger=True)
    for theme in THEMES:
        unassigned = inputs.unheld(theme)
        for list_no, target in enumerate(inputs.recipients, 1):
            unassigned -= take(
                chapters[target, theme], unassigned, rules.quota, list_no=list_no
            )
    assert not any(chapters.values())


def test_whole_corpus_is_distributed_evenly(spark, case):
    folder, _ = case
    plan = records(draws.whole_corpus_reading_plan(spark, folder))
    inputs = ExpectedDrawInputs(folder)
    minutes = {
        row["reference"]: row["reading_minutes"]
        for row in run_statement(folder, "reading_times")
    }
    assert sorted(row["reference"] for row in plan) == sorted(inputs.postcode_of)
    linked_postcodes = set().union(*inputs.links.values())
    counts_by_postcode = defaultdict(Counter)
    for row in plan:
        postcode = inputs.postcode_of[row["reference"]]
        assert (row["is_local"], row["reading_minutes"]) == (
            postcode in linked_postcodes,
            minutes[row["reference"]],
        )
        counts_by_postcode[postcode if row["is_local"] else None][row["target_id"]] += 1
    for postcode, counts in counts_by_postcode.items():
        readers = [
            target
            for target in inputs.recipients
            if postcode is None or postcode in inputs.links[target]
        ]
        assert set(counts) <= set(readers)
        assert max(counts.values()) - min(counts[target] for target in readers) <= 1


def compute_maximum_matching(readers_by_reference, quota):
    """Return the size of a maximum bipartite matching with ``quota`` slots per reader, using augmenting paths."""
    assignments = defaultdict(list)

    def augment(reference, visited):
        for reader in readers_by_reference[reference]:
            if reader not in visited:
                visited.add(reader)
                assigned = assignments[reader]
                if len(assigned) == quota and (
                    moved := next(
                        (ref for ref in assigned if augment(ref, visited)), None
                    )
                ):
                    assigned.remove(moved)
                if len(assigned) < quota:
                    assigned.append(reference)
                    return True
        return False

    return sum(augment(reference, set()) for reference in readers_by_reference)


def test_disjoint_allocation_is_a_maximum_matching(spark, case):
    folder, rules = case[0], DrawRules(quota=4)
    by_theme = group_rows(
        records(draws.disjoint_local_allocation(spark, folder, rules)), "theme"
    )
    inputs = ExpectedDrawInputs(folder)
    for theme in THEMES:
        readers_by_reference, rows = defaultdict(list), by_theme[theme]
        for target in inputs.recipients:
            for reference in inputs.local(target, theme):
                readers_by_reference[reference].append(target)
        assert sorted(row["reference"] for row in rows) == sorted(readers_by_reference)
        assert all(
            row["target_id"] in [None, *readers_by_reference[row["reference"]]]
            for row in rows
        )
        assigned_counts = Counter(
            row["target_id"] for row in rows if row["target_id"] is not None
        )
        assert max(assigned_counts.values(), default=0) <= rules.quota
        assert assigned_counts.total() == compute_maximum_matching(
            readers_by_reference, rules.quota
        )
        assert all(row["theme_total"] == assigned_counts.total() for row in rows)


def test_neighbour_fallback_traverses_long_chains(spark, tmp_path):
    registers = make_registers(
        **{f"Seat{i}": [f"{i:05d}", f"{i + 1:05d}"] for i in range(1, 41)}
    )
    contributions = with_load_numbers(
        [form("1-1", "00001"), form("1-2", "00001"), form("2-1", "00041")]
    )
    data_dir = write_tables(tmp_path, contributions=contributions, **registers)
    result_df = draws.neighbour_fallback_reach(spark, data_dir, DrawRules(quota=2))
    rows = tuples(result_df, "theme", "district", "hops", "n_available")
    assert rows[:40] == [("1", f"{hops + 1:02d}", hops, 2) for hops in range(40)]
    assert {(theme, hops, n) for theme, _, hops, n in rows[40:]} == {
        ("2", None, 1),
        ("3", None, 0),
        ("4", None, 0),
    }


def test_top_up_is_not_biased_towards_new_contributions(spark, tmp_path):
    def run_top_up(n_forms, quota):
        forms = with_load_numbers(form(f"1-{i}") for i in range(n_forms))
        data_dir = write_tables(
            tmp_path / str(n_forms), contributions=forms, **make_registers(Loin=[])
        )
        assigned_df = packs.top_up_ledger(
            spark, data_dir, tmp_path / "out", DrawRules(quota=quota)
        ).dropna()
        return [int(reference[2:]) for (reference,) in tuples(assigned_df, "reference")]

    assert len(run_top_up(500, quota=100)) == 100
    assert 35 <= sum(form_no >= 500 for form_no in run_top_up(900, quota=200)) <= 65


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    """Write the same dataset in original and reversed row order, and return both folders.

    Ninety districts share a postcode with 20 contributions, one of which is loaded 50 times.
    Another 20 contributions have a different postcode.
    """
    tables = make_registers(**{f"Seat{i}": ["01000", f"011{i:02d}"] for i in range(90)})
    forms = [
        form(f"1-{i}", "01000" if i < 20 else "02000") for i in [*[0] * 49, *range(40)]
    ]
    tables["contributions"] = with_load_numbers(forms)
    reversed_tables = {name: rows[::-1] for name, rows in tables.items()}
    return [
        write_tables(tmp_path_factory.mktemp("city"), **dataset)
        for dataset in (tables, reversed_tables)
    ]


@pytest.mark.parametrize(
    ("job", "picks"),
    [
        (draws.allocate_by_district, "tier = 1"),
        (draws.allocate_by_area, "tier = 2"),
        (draws.allocate_mostly_local, "not is_local"),
    ],
)
def test_samples_are_uniform_and_differ_between_targets(spark, city, job, picks):
    rows = records(job(spark, city[0], DrawRules(quota=12)).filter(picks))
    frequencies = Counter(row["reference"] for row in rows)
    mean = len(rows) / 20
    assert len(frequencies) == 20
    assert (
        sum((n - mean) ** 2 / mean for n in frequencies.values()) < 43.8
    ), "chi-squared at 0.1%"
    assert (
        len(
            {
                frozenset(row["reference"] for row in pack)
                for pack in group_rows(rows, "target_id").values()
            }
        )
        > 80
    )


@pytest.mark.parametrize(
    "job",
    [
        draws.allocate_by_district,
        draws.allocate_by_area,
        draws.allocate_mostly_local,
        draws.exclusive_draw,
        draws.whole_corpus_reading_plan,
        draws.disjoint_local_allocation,
    ],
)
def test_samples_depend_on_seed_not_row_order(spark, city, job):
    original_result, reversed_result = (
        tuples(job(spark, folder, DrawRules(quota=4))) for folder in city
    )
    assert (
        original_result
        == reversed_result
        != tuples(job(spark, city[0], DrawRules(quota=4, seed=1)))
    )
