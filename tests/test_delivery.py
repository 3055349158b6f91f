"""Tests for pack indexing, verification, reissues and withdrawals. People, texts and corrupt files are synthetic."""

import gzip
import json
from datetime import UTC, datetime

import pytest

from readingpacks.plans import delivery, packs, withdrawals
from readingpacks.rules import THEMES, DrawRules
from readingpacks.sources.catalog import Catalog, Database
from readingpacks.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    documents,
    entries,
    get_file_mtimes,
    form,
    with_load_numbers,
    scans_of,
    make_registers,
    stopping_at,
    tuples,
    write_tables,
)

QUOTA_ONE_RULES = DrawRules(quota=1)


def day(day_of_month):
    return datetime(2023, 2, day_of_month, tzinfo=UTC)


def make_pack_entries(target_id, form_no):
    return [(target_id, f"{theme}-{form_no}") for theme in THEMES]


def town(folder, **tables):
    """Write a dataset with three complete packs and a partial one. Per theme, forms 0-1 are in 01100 and 2 in 02100."""
    postcodes = ["01100", "01100", "02100"]
    forms = [
        form(f"{theme}-{i}", code, "mot")
        for theme in THEMES
        for i, code in enumerate(postcodes)
    ]
    ledger = entries(
        [
            *make_pack_entries("Bourg,A", 0),
            *make_pack_entries("01100", 1),
            *make_pack_entries("guest", 0),
            ("Hameau,A", "1-1"),
        ]
    )
    registers = make_registers(Bourg=["01100"], Hameau=["01200"], Loin=["01300"])
    return write_tables(
        folder,
        **{"contributions": with_load_numbers(forms), "ledger": ledger}
        | registers
        | tables,
    )


def test_pack_index_maps_each_key_to_its_document(spark, tmp_path):
    data_dir = town(tmp_path / "data")
    out_dir = tmp_path / "out"
    with stopping_at("/finished_packs/"):
        delivery.export_pack_index(spark, data_dir, out_dir, QUOTA_ONE_RULES)
    index_df = delivery.export_pack_index(spark, data_dir, out_dir, QUOTA_ONE_RULES)
    rows = tuples(index_df)
    mtimes = get_file_mtimes(out_dir / "packs")
    assert [row[:4] for row in rows] == [
        ("01100", 0, "finished", 0),
        ("Bourg,A", 1, "finished", 0),
        ("Hameau,A", 1, "off_quota", None),
        ("Loin,A", 1, "not_drawn", None),
        ("guest", 0, "finished", 0),
    ]
    indexed_texts = {
        url: gzip.decompress((out_dir / path).read_bytes()).decode()
        for url, *_, path in rows
        if path
    }
    assert indexed_texts == documents(spark, out_dir)
    assert (
        tuples(delivery.export_pack_index(spark, data_dir, out_dir, QUOTA_ONE_RULES))
        == rows
    )
    assert (
        tuples(Database(spark, out_dir).export("pack_index").read(index_df.schema))
        == rows
    )
    assert get_file_mtimes(out_dir / "packs") == mtimes


def test_archived_files_get_first_matching_verdict(spark, tmp_path):
    def make_archive(*references, ending=r"\end{document}", encoding="utf-8"):
        lines = [
            rf"N\degree {reference} (lecture : 2 min.) é" for reference in references
        ]
        return gzip.compress("\r\n".join([*lines, ending]).encode(encoding))

    pack_refs = ["1-0", "2-0", "3-0", "4-0"]
    cases = [
        (
            "guest",
            make_archive(*pack_refs, ending=r"N\degree 9 \end{document}"),
            "ok",
            4,
            [],
            [],
        ),
        ("guest", make_archive(*pack_refs, "4-0"), "wrong_order", 5, [], []),
        (
            "guest",
            make_archive("x", *pack_refs[:2], "1-1", "x"),
            "wrong_contents",
            5,
            pack_refs[2:],
            ["1-1", "x"],
        ),
        ("guest", make_archive("1-0", ending=""), "unfinished", 1, pack_refs[1:], []),
        ("Hameau,A", make_archive("1-1"), "off_quota", 1, [], []),
        ("nobody", make_archive(), "off_quota", 0, [], []),
    ]
    corrupt_files = [
        None,
        b"",
        b"plain",
        make_archive(*pack_refs)[:-4],
        make_archive(*pack_refs, encoding="latin-1"),
    ]
    cases += [
        ("01100", content, "unreadable", None, None, None) for content in corrupt_files
    ]
    data_dir = town(
        tmp_path,
        pack_files=[(file_no, *case[:2]) for file_no, case in enumerate(cases)],
    )
    expected = [(case[0], file_no, *case[2:]) for file_no, case in enumerate(cases)]
    missing = ("Bourg,A", None, "no_document", None, None, None)
    assert tuples(
        delivery.verify_written_packs(spark, data_dir, rules=QUOTA_ONE_RULES)
    ) == sorted([*expected, missing])


def test_flags_mismatch_between_written_pack_and_ledger(spark, tmp_path):
    data_dir = town(tmp_path / "data")
    out_dir = tmp_path / "out"
    packs.recipient_packs(
        spark, data_dir, out_dir, QUOTA_ONE_RULES, only=["Bourg,A", "Hameau,A"]
    )
    Database(spark, out_dir).ledger.append(
        spark.createDataFrame([(99, "Bourg,A", "2-2")], INPUT_SCHEMAS["ledger"])
    )
    mtimes = get_file_mtimes(out_dir)
    assert tuples(
        delivery.verify_written_packs(spark, data_dir, out_dir, QUOTA_ONE_RULES),
        "target_id",
        "verdict",
        "missing",
    ) == [
        ("01100", "no_document", None),
        ("Bourg,A", "wrong_contents", ["2-2"]),
        ("Hameau,A", "ok", []),
        ("guest", "no_document", None),
    ]
    assert get_file_mtimes(out_dir) == mtimes


def test_reissues_only_packs_with_edited_contributions(spark, tmp_path):
    def make_record(reference, answer):
        response = {
            "questionId": "q1",
            "questionTitle": form("", "", "")["responses"][0]["question"],
        }
        return {
            "reference": reference,
            "authorZipCode": "01100",
            "responses": [response | {"formattedValue": answer}],
        }

    payload = json.dumps(
        [
            make_record("3-1", "revu " * 9000),
            make_record("2-1", "Mot"),
            make_record("1-0", "mot"),
        ]
    )
    data_dir = town(
        tmp_path / "data", export_records=[(1, "export.json", day(1), payload)]
    )
    out_dir = tmp_path / "out"
    with stopping_at("/finished_packs/", occurrence=2):
        delivery.reissue_outdated_packs(spark, data_dir, out_dir, QUOTA_ONE_RULES)
    old = documents(spark, out_dir)
    assert len(old) == 3 and "revu" not in old["01100"]

    assert tuples(
        delivery.reissue_outdated_packs(spark, data_dir, out_dir, QUOTA_ONE_RULES)
    ) == [
        ("01100", "reissued", ["2-1", "3-1"], 0, 60, 1),
        ("Bourg,A", "kept", [], 0, 0, 0),
        ("guest", "kept", [], 0, 0, 0),
    ]
    new = documents(spark, out_dir)
    mtimes = get_file_mtimes(out_dir / "packs")
    assert (
        "revu" in new["01100"]
        and "minimum : 1." in new["01100"]
        and new == old | {"01100": new["01100"]}
    )
    assert set(
        tuples(
            delivery.reissue_outdated_packs(spark, data_dir, out_dir, QUOTA_ONE_RULES),
            "outcome",
        )
    ) == {("kept",)}
    assert get_file_mtimes(out_dir / "packs") == mtimes


def test_withdrawal_is_atomic_idempotent_and_applies_to_later_draws(spark, tmp_path):
    requests = [("1-0", None), ("1-0", day(3)), ("1-0", day(2))]
    requests += [("2-1", None), ("2-0", None), (None, day(1)), ("1-2", None)]
    data_dir = town(
        tmp_path / "data",
        withdrawals=[(i, *request) for i, request in enumerate(requests)],
    )
    out_dir = tmp_path / "out"
    packs.assemble_packs(spark, data_dir, out_dir, QUOTA_ONE_RULES)
    with stopping_at("/ledger/00000002"):
        withdrawals.withdraw_contributions(spark, data_dir, out_dir, QUOTA_ONE_RULES)
    assert tuples(Catalog(spark, out_dir)["ledger"]) == tuples(
        Catalog(spark, data_dir)["ledger"]
    )
    assert len(documents(spark, out_dir)) == 3

    removals = tuples(
        withdrawals.withdraw_contributions(spark, data_dir, out_dir, QUOTA_ONE_RULES)
    )
    assert removals == [
        ("01100", "2-1", "2", None, 0, None, None, False),
        ("Bourg,A", "1-0", "1", day(2), 0, "1-1", 1, True),
        ("Bourg,A", "2-0", "2", None, 0, "2-2", 3, False),
        ("guest", "1-0", "1", day(2), 0, None, None, False),
        ("guest", "2-0", "2", None, 0, None, None, False),
    ]
    mtimes = get_file_mtimes(out_dir)
    assert (
        tuples(
            withdrawals.withdraw_contributions(
                spark, data_dir, out_dir, DrawRules(quota=1, seed=5)
            )
        )
        == removals
    )
    assert get_file_mtimes(out_dir) == mtimes and documents(spark, out_dir) == {}

    packs.recipient_packs(spark, data_dir, out_dir, QUOTA_ONE_RULES)
    assert not {"1-0", "1-2", "2-0", "2-1"} & {
        row[2] for row in tuples(Catalog(spark, out_dir)["ledger"])
    }
    text = documents(spark, out_dir)["Bourg,A"]
    assert "{1-1}" in text and "{2-2}" in text and "{1-0}" not in text


def test_replacements_fill_only_vacated_slots_within_quota(
    spark, tmp_path, as_if_large
):
    assignments = [("Bourg,A", f"1-{i}") for i in (3, 2, 1, 0, 0)] + [
        ("Bourg,A", "2-0")
    ]
    data_dir = town(
        tmp_path,
        contributions=with_load_numbers(
            form(f"{theme}-{i}", "01100") for theme in "12" for i in range(9)
        ),
        ledger=entries(assignments),
        withdrawals=[(1, "1-0", None), (2, "1-2", None), (3, "2-0", None)],
    )
    removals_df = withdrawals.withdraw_contributions(
        spark, data_dir, rules=DrawRules(quota=3)
    )
    assert tuples(removals_df, "reference", "n_left", "tier") == [
        ("1-0", 2, None),
        ("1-2", 2, 1),
        ("2-0", 0, 1),
    ]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Write raw inputs: one district, one postcode and a form per theme. The first form's older export arrives last."""

    def to_json(reference, title):
        return json.dumps(
            {
                "reference": reference,
                "authorId": "a",
                "authorZipCode": "01100",
                "title": title,
            }
        )

    records = [
        (1, "b.json", day(2), to_json("1-1", "newer")),
        (2**40, "a.json", day(1), to_json("1-1", "older")),
    ]
    records += [
        (int(theme), "a.json", day(1), to_json(f"{theme}-1", "other"))
        for theme in "234"
    ]
    commune = {
        "code_commune_insee": "01001",
        "nom_de_la_commune": "BOURG",
        "code_postal": "01100",
    }
    registers = {
        "districts.csv": "a,b,c,d,e,f,g\n1,Val,1,Bourg,1,1,Bourg\n",
        "postcodes.geojson": json.dumps({"features": [{"properties": commune}]}),
        "recipients.tsv": "\r\n".join(
            [
                "preamble",
                "\t".join("abcdefghi"),
                "01\tVal\t01\tPremière\tBourg\tA\tF\t\t",
            ]
        ),
    }
    files = [(name, text.encode("latin-1")) for name, text in registers.items()]
    folder = tmp_path_factory.mktemp("raw")
    return write_tables(
        folder,
        export_records=records,
        registry_files=files,
        departments=[("01", "Val")],
    )


def test_packs_from_raw_sources_use_latest_export_despite_arrival_order(
    spark, raw, tmp_path
):
    report = {
        row[0]: row[1:]
        for row in tuples(
            packs.packs_from_raw_sources(spark, raw, tmp_path, QUOTA_ONE_RULES)
        )
    }
    contributions_df = Catalog(spark, tmp_path)["contributions"]
    assert dict(contributions_df.dtypes)["load_no"] == "bigint"
    assert [title for _, title in tuples(contributions_df, "load_no", "title")] == [
        "other"
    ] * 3 + ["older", "newer"]
    n_chars = 4 * contributions_df.first().payload_chars
    assert report["Bourg,A"] == ("recipient", 4, n_chars, 4, 0, 1, 1, "complete", 0)
    assert report["01100"] == ("postcode", 4, n_chars, 4, 0, None, None, "complete", 0)
    assert report["02"] == ("department", 0, 0, 0, 0, None, None, "unknown", None)
    texts = documents(spark, tmp_path)
    mtimes = get_file_mtimes(tmp_path / "packs") | get_file_mtimes(tmp_path / "ledger")
    assert sorted(texts) == ["01", "01100", "Bourg,A"]
    assert all("Newer" in text and "Older" not in text for text in texts.values())

    rerun_df = packs.packs_from_raw_sources(spark, raw, tmp_path, QUOTA_ONE_RULES)
    assert {row[0]: row[1:] for row in tuples(rerun_df)} == report
    assert (
        get_file_mtimes(tmp_path / "packs") | get_file_mtimes(tmp_path / "ledger")
        == mtimes
    )


def test_on_demand_pack_reuses_precomputed_sizes_and_ranks(spark, raw, tmp_path):
    packs.packs_from_raw_sources(spark, raw, tmp_path, QUOTA_ONE_RULES, only=[])
    ranks = Database(spark, tmp_path).table("ranks")
    catalog = Catalog(spark, tmp_path)
    ranks.replace(catalog.ranks().replace(1, 77, "rank_national"))
    assert catalog.ranks() is None
    catalog.vouch_for(ranks)

    with scans_of(spark, "responses") as text_scans:
        report_df = packs.packs_from_raw_sources(
            spark, raw, tmp_path, QUOTA_ONE_RULES, only=["Bourg,A", "Nul,B", "99999"]
        )
    statuses = dict(tuples(report_df, "target_id", "status"))
    assert statuses == {"99999": "unknown", "Bourg,A": "complete", "Nul,B": "unknown"}
    assert text_scans and all("In(load_no" in scan for scan in text_scans)
    assert "77e du pays" in documents(spark, tmp_path)["Bourg,A"]

    contributions = Database(spark, tmp_path).table("contributions")
    contributions.replace(contributions.read())
    assert catalog.ranks() is None
