"""Tests for recording draws in the ledger and writing pack documents. All people and texts are synthetic."""

from pathlib import Path

import pytest

from readingpacks import cli
from readingpacks.plans import packs, texts
from readingpacks.rules import THEME_LABELS, THEMES, DrawRules
from readingpacks.sources import shelf
from readingpacks.sources.catalog import Catalog
from readingpacks.templates import DEFAULT_TEMPLATE, BlockTemplate, PackTemplate
from tests.support import (
    LONG_QUESTION,
    documents,
    entries,
    get_file_mtimes,
    form,
    group_rows,
    with_load_numbers,
    records,
    scans_of,
    make_registers,
    run_statement,
    stopping_at,
    tuples,
    write_tables,
)

QUOTA_TWO_RULES = DrawRules(quota=2)
EXISTING_LEDGER_ENTRIES = [
    ("Bourg,A", "1-5"),
    ("Bourg,A", "1-5"),
    ("Bourg,A", "1-gone"),
    *(("Trop,A", f"2-{n}") for n in (0, 1, 3)),
]


def assert_in_order(text, substrings):
    position = 0
    for substring in substrings:
        position = text.index(substring, position) + len(substring)


def corpus():
    """Build eight forms per theme, each a ten-minute read: two in 01100, one in 01200, three in 02100, two abroad."""
    postcodes = ["01100", "01100", "01200", "02100", "02100", "02100", "99999", "99999"]
    return with_load_numbers(
        form(f"{theme}-{i}", postcode, "mot " * 1500, title=f"titre {theme}.{i}")
        for theme in THEMES
        for i, postcode in enumerate(postcodes)
    )


@pytest.fixture(scope="module")
def village(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("village"),
        contributions=corpus(),
        ledger=entries(EXISTING_LEDGER_ENTRIES),
        departments=[("01", "Val & Mont"), ("03", "Vide")],
        meeting_docs=[{"postcode": "01100", "town": "BOURG", "meeting_date": "1 mars"}]
        * 2,
        **make_registers(Bourg=["01100"], Hameau=["01200"], Loin=[], Trop=["01100"]),
    )


def test_rendered_blocks_contain_typeset_answers(spark, awkward):
    typeset = {
        (row["load_no"], row["response_no"]): row
        for row in run_statement(awkward, "typeset_answers")
    }
    load_no_by_reference = {
        row["reference"]: row["load_no"]
        for row in run_statement(awkward, "current_contributions")
    }
    labels = {
        row["reference"]: row["reading_label"]
        for row in run_statement(awkward, "reading_times")
    }
    answers = group_rows(
        sorted(
            run_statement(awkward, "classify_answers"),
            key=lambda row: row["response_no"],
        ),
        "reference",
    )
    blocks = records(texts.render_contributions(spark, awkward))
    assert sorted(row["reference"] for row in blocks) == sorted(load_no_by_reference)
    for row in blocks:
        reference, expected = row["reference"], []
        for answer in answers[reference]:
            if answer["kind"] in ("free_text", "yes_no"):
                expected.append(answer["question"].capitalize())
            if answer["kind"] != "unanswered":
                expected.append(
                    typeset[load_no_by_reference[reference], answer["response_no"]][
                        "with_breaks"
                    ]
                )
        assert (row["passages"], row["reading_label"]) == (expected, labels[reference])
        heading_fields = [
            row["title"],
            row["postcode"],
            row["published_day"] or "",
            reference,
            row["reading_label"],
        ]
        assert_in_order(
            row["block"],
            heading_fields + (expected or [DEFAULT_TEMPLATE.block.unanswered]),
        )


def test_renders_block_with_custom_template(spark, tmp_path):
    row = form(
        "1-1",
        "ab_1",
        "un. deux",
        "OUI",
        " ",
        "suite",
        title="titre 5%",
        published_at="2023-02-03T23:00:00Z",
    )
    row["responses"][3]["question"] = "Pourquoi ?"
    template = BlockTemplate(
        heading="<<title>>|<<postcode>>|<<published_day>>",
        free_text="|F <<answer>>",
        yes_no="|Y <<question>> <<answer>>",
        follow_up="|U <<answer>>",
    )
    rendered_df = texts.render_contributions(
        spark, write_tables(tmp_path, contributions=with_load_numbers([row])), template
    )
    expected_answers = f"|F Un.\\newline\r\ndeux|Y {LONG_QUESTION} OUI|U Suite"
    assert rendered_df.first().block == r"Titre 5\%|Ab\_1|2023-02-03" + expected_answers


def test_recipient_packs_match_ledger_and_are_idempotent(spark, village, tmp_path):
    assert tuples(packs.recipient_packs(spark, village, tmp_path, QUOTA_TWO_RULES)) == [
        ("Bourg,A", 1, 7, 0, "complete", 1),
        ("Hameau,A", 0, 4, 4, "complete", 1),
        ("Loin,A", 0, 0, 8, "complete", 1),
        ("Trop,A", 3, 6, 0, "off_quota", None),
    ]
    ledger = tuples(Catalog(spark, tmp_path)["ledger"])
    pack_documents = documents(spark, tmp_path)
    assert ledger[:6] == entries(EXISTING_LEDGER_ENTRIES) and [
        row[0] for row in ledger
    ] == list(range(1, 36))
    assert sorted(pack_documents) == ["Bourg,A", "Hameau,A", "Loin,A"]
    for target, text in pack_documents.items():
        references = dict.fromkeys(
            reference
            for _, entry_target, reference in ledger
            if entry_target == target and reference != "1-gone"
        )
        chapters = [
            [
                THEME_LABELS[theme],
                *(f"{{{ref}}}" for ref in references if ref[0] == theme),
            ]
            for theme in THEMES
        ]
        assert_in_order(
            text,
            [
                r"\begin{document}",
                *sum(chapters, []),
                "minimum : 1.",
                r"\end{document}",
            ],
        )
        assert text.count(r"\section") == 8
    expected_cover = [
        "Madame la députée A Bourg",
        "circonscription : 8.",
        "1ère",
        "2 documents concernant 1 réunion",
    ]
    assert_in_order(pack_documents["Bourg,A"], expected_cover)
    assert "circonscription" not in pack_documents["Loin,A"]

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = packs.recipient_packs(spark, village, tmp_path, QUOTA_TWO_RULES)
    assert tuples(rerun_df, "n_kept", "n_local", "n_fallback", "reading_hours") == [
        (8, 0, 0, 1)
    ] * 3 + [(9, 0, 0, None)]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_restart_with_different_seed_preserves_recorded_draws(spark, village, tmp_path):
    with stopping_at("/finished_packs/"):
        packs.area_packs(spark, village, tmp_path, QUOTA_TWO_RULES)
    ledger_before = tuples(Catalog(spark, tmp_path)["ledger"])
    assert documents(spark, tmp_path) == {}

    report = {
        row[0]: row[1:]
        for row in tuples(
            packs.area_packs(spark, village, tmp_path, DrawRules(quota=2, seed=1))
        )
    }
    assert tuples(Catalog(spark, tmp_path)["ledger"]) == ledger_before
    assert (
        report["01"] == report["01100"] == report["01200"] == (8, 0, 0, "complete", 1)
    )
    pack_documents = documents(spark, tmp_path)
    assert sorted(pack_documents) == ["01", "01100", "01200"]
    assert (
        r"Val \& Mont (01)" in pack_documents["01"]
        and r"BOURG\newline TROP" in pack_documents["01100"]
    )


def test_cli_writes_only_selected_packs(spark, village, tmp_path):
    options = f"--data {village} --output {tmp_path}/out --result {tmp_path}/result --quota 2 --only 01200 02 03 99999"
    cli.main(["area_packs", *options.split()])
    assert tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        ("01200", 0, 4, 4, "complete", 1),
        ("02", 0, 0, 0, "unknown", None),
        ("03", 0, 0, 0, "off_quota", None),
        ("99999", 0, 0, 0, "unknown", None),
    ]
    assert list(documents(spark, tmp_path / "out")) == ["01200"]


def test_finished_target_skips_draw_and_text_scan(spark, village, tmp_path):
    packs.area_packs(spark, village, tmp_path, QUOTA_TWO_RULES, only=["01"])
    mtimes_before = get_file_mtimes(tmp_path)
    for job in (packs.area_packs, packs.top_up_ledger):
        with pytest.raises(ValueError, match="finished packs with a quota of 2"):
            job(spark, village, tmp_path, DrawRules(quota=3))
    with scans_of(spark, "responses") as text_scans:
        rerun_rows = tuples(
            packs.area_packs(spark, village, tmp_path, QUOTA_TWO_RULES, only=["01"])
        )
    assert rerun_rows == [("01", 8, 0, 0, "complete", 1)]
    assert text_scans == [] and get_file_mtimes(tmp_path) == mtimes_before


def test_assemble_packs_scans_text_once_and_writes_one_file_per_pack(spark, tmp_path):
    assignments = [
        (target, f"{theme}-{i}") for target in "ab" for theme in THEMES for i in (0, 1)
    ]
    data_dir = write_tables(
        tmp_path / "data", contributions=corpus(), ledger=entries(assignments)
    )
    output_dir = tmp_path / "out"
    with scans_of(spark, "responses") as text_scans:
        pack_rows = tuples(
            packs.assemble_packs(spark, data_dir, output_dir, QUOTA_TWO_RULES),
            "target_id",
            "reading_minutes",
        )
    assert pack_rows == [("a", 80), ("b", 80)] and len(text_scans) == 1
    assert [file.suffix for file in output_dir.glob("packs/*/pack=*/*")] == [
        ".gz",
        ".gz",
    ]
    assert (
        tuples(
            packs.assemble_packs(spark, data_dir, output_dir, QUOTA_TWO_RULES),
            "target_id",
            "reading_minutes",
        )
        == pack_rows
    )


def test_interrupted_top_up_leaves_ledger_unchanged(spark, village, tmp_path):
    with stopping_at("/ledger/00000002"):
        packs.top_up_ledger(spark, village, tmp_path, QUOTA_TWO_RULES)
    assert tuples(Catalog(spark, tmp_path)["ledger"]) == entries(
        EXISTING_LEDGER_ENTRIES
    )
    new_entries = tuples(
        packs.top_up_ledger(spark, village, tmp_path, QUOTA_TWO_RULES).dropna(),
        "target_id",
        "reference",
    )
    assert tuples(
        Catalog(spark, tmp_path)["ledger"], "target_id", "reference"
    ) == sorted(EXISTING_LEDGER_ENTRIES + new_entries)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        packs.top_up_ledger(spark, village, tmp_path, QUOTA_TWO_RULES)
        .dropna()
        .isEmpty()
    )
    assert get_file_mtimes(tmp_path) == mtimes_before

    contents_by_target = dict(
        tuples(
            packs.assemble_packs(spark, village, tmp_path, QUOTA_TWO_RULES),
            "target_id",
            "contents",
        )
    )
    assert sorted(contents_by_target["Loin,A"]) == [
        reference for target, reference in new_entries if target == "Loin,A"
    ]
    assert_in_order(
        documents(spark, tmp_path)["Loin,A"],
        [f"{{{reference}}}" for reference in contents_by_target["Loin,A"]],
    )


def test_resume_writes_only_missing_packs(spark, tmp_path, monkeypatch, as_if_large):
    targets = ["", "a/../b", "a_b", "a b", "É,é", "x" * 400, "01100"]
    assignments = [
        (target, f"{theme}-{i}")
        for target in targets
        for theme in reversed(THEMES)
        for i in (7, 0)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        contributions=corpus(),
        ledger=entries([*assignments, ("short", "1-1")]),
    )
    template = PackTemplate(
        opening="<<addressee>>",
        chapter="#",
        block=BlockTemplate("<<reference>>", ""),
        closing="<<reading_hours>> h",
    )
    output_dir = tmp_path / "out"
    monkeypatch.setattr(shelf, "PACKS_PER_INSTALMENT", 4)
    with stopping_at("/finished_packs/", occurrence=2):
        packs.assemble_packs(spark, data_dir, output_dir, QUOTA_TWO_RULES, template)
    finished_targets = set(documents(spark, output_dir))
    first_batch_mtimes = get_file_mtimes(output_dir / "packs/00000001-part")
    assert 0 < len(finished_targets) < len(targets)
    for uncommitted_file in Path(output_dir, "packs/00000002-part").rglob("*.gz"):
        uncommitted_file.write_bytes(uncommitted_file.read_bytes()[:12])

    expected_rows = [
        (target, "skipped" if target in finished_targets else "written", 8)
        for target in targets
    ]
    resumed_df = packs.resume_packs(
        spark, data_dir, output_dir, QUOTA_TWO_RULES, template
    )
    assert tuples(resumed_df) == sorted([*expected_rows, ("short", "off_quota", 1)])
    body = "".join(f"#\n{theme}-7\n{theme}-0\n" for theme in THEMES)
    assert documents(spark, output_dir) == {
        target: target.replace("_", r"\_") + f"\n{body}1 h\n" for target in targets
    }
    assert get_file_mtimes(output_dir / "packs/00000001-part") == first_batch_mtimes
