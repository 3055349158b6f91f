"""Small test cases with hand-computed expected results. All people and places are fictional."""

import json
from datetime import UTC, datetime

import pytest

from readingpacks.plans import assignments, checks, draws, places, statistics
from readingpacks.rules import THEMES, DrawRules
from tests.support import (
    entries,
    form,
    with_load_numbers,
    make_registers,
    tuples,
    write_tables,
)


def test_tied_districts_share_a_rank_and_leave_a_gap(spark, tmp_path):
    authors_by_postcode = {
        "01100": "abc",
        "01200": "abcc",
        "01300": "a",
        "01400": [None],
    }
    forms = with_load_numbers(
        form("1-1", code, author_id=author)
        for code, authors in authors_by_postcode.items()
        for author in authors
    )
    registers = make_registers(
        A=["01100"], B=["01200"], C=["01300"], D=["01400"], E=["01500"]
    )
    ranks_df = statistics.district_ranks(
        spark, write_tables(tmp_path, contributions=forms, **registers)
    )
    expected = [("01", 3, 1, 1), ("02", 3, 1, 1), ("03", 1, 3, 3), ("04", 0, 4, 4)]
    assert (
        tuples(ranks_df, "district", "n_authors", "rank_national", "rank_dept")
        == expected
    )


def test_map_point_averages_over_all_join_paths_and_postcode_communes(spark, tmp_path):
    # Commune 1 lies in two cantons and shares its postcode with commune 9, so both points count twice.
    data = write_tables(
        tmp_path,
        recipients=[("01", "01", "Le Bourg", "A", "F")],
        district_communes=[
            {"dept": "1", "commune": commune, "district": "1"} for commune in "112"
        ],
        postal_communes=[
            ("01001", "", "01100", 0, 40),
            ("01009", "", "01100", 5, 40),
            ("01002", "", "01200", 10, 45),
        ],
    )
    assert tuples(
        places.export_map_layer(spark, data), "url", "longitude", "latitude"
    ) == [("Le_Bourg,A", 4, 41)]


def test_pack_is_ready_only_at_exact_quota(spark, tmp_path):
    exact_quota_refs = [f"{theme}-0" for theme in THEMES]
    refs_by_target = {
        "exact": [*exact_quota_refs, "1-0", "1-gone"],
        "over": [*exact_quota_refs, "1-1"],
        "short": exact_quota_refs[1:],
    }
    ledger = entries(
        (target_id, reference)
        for target_id, references in refs_by_target.items()
        for reference in references
    )
    data = write_tables(
        tmp_path,
        contributions=with_load_numbers(map(form, [*exact_quota_refs, "1-1"])),
        ledger=ledger,
    )
    deficits_df = assignments.quota_deficits(spark, data, DrawRules(quota=1)).filter(
        "theme = '1' AND target_id > 'a'"
    )
    assert tuples(deficits_df.drop("theme")) == [
        ("exact", 1, 0, True),
        ("over", 2, 0, False),
        ("short", 0, 1, False),
    ]


def test_ledger_audit_reports_first_violated_rule(spark, tmp_path):
    forms = [
        form("1-1", "01100"),
        form("1-2", "01200"),
        form("1-3", "02100"),
        form("9-1"),
    ]
    forms.append(form("2-1", "01100", "x" * 600))
    assigned_refs = ["1-3", "1-1", "1-1", None, "1-gone", "9-1", "2-1", "1-2"]
    ledger = entries(
        [*(("01100", reference) for reference in assigned_refs), ("Bourg,A", "1-3")]
    )
    data = write_tables(tmp_path, contributions=with_load_numbers(forms), ledger=ledger)
    assert tuples(
        assignments.ledger_audit(spark, data, DrawRules(quota=1, max_chars=500)),
        "entry_no",
        "problem",
    ) == [
        (1, "outside_area"),
        (3, "repeat"),
        (4, "no_reference"),
        (5, "unknown_reference"),
        (6, "not_drawable"),
        (7, "not_drawable"),
        (8, "over_quota"),
    ]


def test_pack_overlap_is_jaccard_similarity(spark, tmp_path):
    suffixes_by_target = {"a": "1123", "b": "239", "c": "34", "d": "5"}
    ledger = entries(
        (target_id, f"1-{suffix}")
        for target_id, suffixes in suffixes_by_target.items()
        for suffix in suffixes
    )
    data = write_tables(
        tmp_path,
        contributions=with_load_numbers(form(f"1-{suffix}") for suffix in "12345"),
        ledger=ledger,
    )
    expected = [("a", "b", 2, 2 / 3), ("a", "c", 1, 1 / 4), ("b", "c", 1, 1 / 3)]
    assert tuples(assignments.pack_overlap(spark, data)) == expected


def test_only_edits_to_rendered_content_make_a_pack_outdated(spark, tmp_path):
    existing_forms = [
        form(f"1-{i}", "01100", published_at="2023-02-03 10:00:00") for i in range(3)
    ]
    base_fields = {
        "authorZipCode": "01100",
        "publishedAt": "2023-02-03 23:00:00",
        "responses": [],
    }
    edits = [
        {"reference": "1-0"},
        {"reference": "1-1", "title": "new"},
        {"reference": "1-2", "authorZipCode": "02"},
    ]
    export = (
        1,
        "export.json",
        datetime(2023, 3, 1, tzinfo=UTC),
        json.dumps([base_fields | edit for edit in edits]),
    )
    ledger = entries([("a", "1-0"), ("b", "1-1"), ("b", "1-1"), ("b", "1-2")])
    data = write_tables(
        tmp_path,
        contributions=with_load_numbers(existing_forms),
        export_records=[export],
        ledger=ledger,
    )
    assert tuples(assignments.outdated_packs(spark, data)) == [("b", 2, 1)]


def test_weights_balance_districts_and_preserve_theme_totals(spark, tmp_path):
    strata = [
        ("01100", "1", 6),
        ("01100", "2", 3),
        ("01200", "1", 2),
        ("01200", "2", 1),
        ("01200", "9", 5),
    ]
    forms = with_load_numbers(
        form(f"{theme}-{code}-{i}", code)
        for code, theme, size in strata
        for i in range(size)
    )
    data = write_tables(
        tmp_path, contributions=forms, **make_registers(A=["01100"], B=["01200"])
    )
    weights = tuples(
        statistics.representativeness_weights(spark, data),
        "district",
        "theme",
        "weight",
    )
    assert [weight for *_, weight in weights] == pytest.approx([2 / 3, 2 / 3, 2, 2])


def test_postal_zones_are_connected_components_over_shared_communes(spark, tmp_path):
    links = [
        ("a", "01300"),
        ("a", "01200"),
        ("b", "01200"),
        ("b", "01100"),
        (None, "01400"),
        (None, "01500"),
    ]
    forms = [
        form("1-1", code, author_id=author)
        for code, author in (("01100", "x"), ("01300", "x"), ("01300", "y"))
    ]
    data = write_tables(
        tmp_path,
        contributions=with_load_numbers(forms),
        postal_communes=[(commune, "", code) for commune, code in links],
    )
    connected_rows = [(code, "01100", 3, 2) for code in ("01100", "01200", "01300")]
    assert tuples(statistics.postal_zones(spark, data)) == [
        *connected_rows,
        ("01400", "01400", 1, 0),
        ("01500", "01500", 1, 0),
    ]


def test_versions_are_classified_as_duplicates_edits_or_conflicts(spark, tmp_path):
    forms = [form("1-1"), form("1-2"), form("1-3"), form("1-4"), form(None)]
    forms += [
        form("1-1"),
        form("1-2", ""),
        form("1-3", contribution_id="other"),
        form(None),
    ]
    assert tuples(
        checks.contribution_versions(
            spark, write_tables(tmp_path, contributions=with_load_numbers(forms))
        )
    ) == [
        ("1-1", 2, 1, 1, 0, 1, 6, "repeated"),
        ("1-2", 2, 2, 1, 1, 2, 7, "edited"),
        ("1-3", 2, 2, 2, 0, 3, 8, "id_conflict"),
    ]


def test_requested_keys_are_classified_by_format(spark, tmp_path):
    keys = ["01100", "01101", "20", "Le_Bourg,A", "le_Bourg,A,x"]
    registers = make_registers(**{"Le Bourg": ["01100"]})
    data = write_tables(
        tmp_path,
        ledger=entries((key, None) for key in keys),
        departments=[("2A", "Sud")],
        **registers,
    )
    assert tuples(places.resolve_pack_requests(spark, data)) == [
        ("01100", "postcode", None, None, True),
        ("01101", "postcode", None, None, False),
        ("20", "department", None, None, True),
        ("Le_Bourg,A", "recipient", "Le Bourg", "A", True),
        ("le_Bourg,A,x", "recipient", "le Bourg", "A", False),
    ]


@pytest.fixture(scope="module")
def valley(spark, tmp_path_factory):
    """Write a dataset with three recipients.

    Amont has two postcodes, one of which is linked twice and shared with Aval.
    Loin's postcode has no rows in the contributions table.
    """
    forms = [
        form("1-1", "01900", author_id="moved"),
        form("1-1", "01100", author_id="a"),
        form("1-2", "01200", author_id="a"),
        form("1-3", "01200", "x" * 50_000, author_id="b"),
        form("2-1", "01100", author_id="c"),
        form("9-1", "01100", author_id=None),
        *(form(f"3-{i}", code) for i, code in enumerate(["97100", "", "97", None])),
    ]
    meetings = [
        *[
            ("01200", "Gué", "01/03/2023", None, url, None)
            for url in ("/b", "/a", "/a", None)
        ],
        ("01100", None, "02/03/2023", None, "/c", None),
    ]
    new_forms = [
        {"id": author, "authorId": author, "authorZipCode": "01300"}
        for author in "wxyzz"
    ]
    return write_tables(
        tmp_path_factory.mktemp("valley"),
        contributions=with_load_numbers(forms),
        ledger=entries(
            [("Amont,A", "1-2"), ("Amont,A", "1-2"), ("01", "2-1"), ("Aval,A", None)]
        ),
        meeting_docs=meetings,
        export_records=[
            (1, "export.json", datetime(2023, 2, 1, tzinfo=UTC), json.dumps(new_forms))
        ],
        departments=[("01", "Val"), ("01", "Mont"), ("2A", "Île"), ("02", None)],
        **make_registers(
            Amont=["01100", "01200", "01200"], Aval=["01200"], Loin=["01300"]
        ),
    )


def test_cover_counts_distinct_authors_and_includes_duplicate_joined_rows(
    spark, valley
):
    assert tuples(statistics.recipient_covers(spark, valley)) == [
        (
            "Amont,A",
            "Madame la députée",
            3,
            7,
            1,
            1,
            "1ère",
            "1ère",
            5,
            1,
            "5 documents concernant 1 réunion",
        ),
        (
            "Aval,A",
            "Madame la députée",
            2,
            2,
            2,
            2,
            "2e",
            "2e",
            4,
            1,
            "4 documents concernant 1 réunion",
        ),
        ("Loin,A", "Madame la députée", 0, 0, None, None, None, None, 0, 0, None),
    ]


def test_area_labels_use_min_department_name_or_all_commune_names(spark, valley):
    covers_df = places.area_covers(spark, valley).filter(
        "target_id IN ('01', '02', '20', '01200')"
    )
    assert tuples(covers_df) == [
        ("01", "department", 1, "Mont (01)", "Mont (01)"),
        ("01200", "postcode", 101, "AMONT, AVAL", r"AMONT\newline AVAL"),
        ("02", "department", 2, None, None),
        ("20", "department", 20, "Île (20)", "Île (20)"),
    ]


def test_contribution_is_attributed_once_to_each_district_of_its_postcode(
    spark, valley
):
    assert tuples(
        statistics.attribute_contributions(spark, valley),
        "reference",
        "district",
        "n_districts",
    ) == [
        ("1-1", "01", 1),
        *(
            (reference, district, 2)
            for reference in ("1-2", "1-3")
            for district in ("01", "02")
        ),
        ("2-1", "01", 1),
        ("9-1", "01", 1),
    ]


def test_meeting_is_listed_for_every_recipient_of_its_postcode(spark, valley):
    meeting = ("01200", "Gué", "01/03/2023", 4, ["/a", "/b"])
    assert tuples(statistics.recipient_meeting_reports(spark, valley)) == [
        ("Amont,A", *meeting),
        ("Aval,A", *meeting),
    ]


def test_unassigned_pool_contains_eligible_contributions_not_in_ledger(spark, valley):
    assert tuples(
        assignments.unassigned_pool(spark, valley),
        "reference",
        "postcode",
        "out_of_area",
    ) == [
        ("1-1", "01100", False),
        ("3-0", "97100", True),
        ("3-1", "", True),
        ("3-2", "97", False),
        ("3-3", None, False),
    ]


def test_recipient_supply_includes_contributions_assigned_to_other_targets(
    spark, valley
):
    supply_df = draws.recipient_supply(spark, valley)
    assert supply_df.count() == 3 * len(THEMES)
    expected = [
        ("Amont,A", "1", 2, 1, 1),
        ("Amont,A", "2", 1, 1, 1),
        ("Aval,A", "1", 1, 0, 1),
    ]
    assert tuples(supply_df.filter("n_local > 0")) == expected


def test_area_supply_falls_back_to_department(spark, valley):
    supply_df = draws.area_supply(spark, valley, DrawRules(quota=2)).filter(
        "theme = '1' AND target_id <= '02'"
    )
    assert tuples(supply_df, "target_id", "n_own", "n_department", "supply") == [
        ("01", 2, 2, "own"),
        ("01100", 1, 2, "department"),
        ("01200", 1, 2, "department"),
        ("01300", 0, 2, "department"),
        ("02", 0, 0, "short"),
    ]


def test_new_exports_update_district_ranks(spark, valley):
    assert tuples(statistics.refresh_district_ranks(spark, valley)) == [
        ("01", "01", 3, 5, 2, 2, 0, 1),
        ("01", "02", 2, 2, 3, 3, 0, 2),
        ("01", "03", 4, 4, 1, 1, 4, None),
    ]
