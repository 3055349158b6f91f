"""Tests for postcode index refreshes and partition pruning in local draws. All people and texts are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from readingpacks.plans import draws, indexing, ingest, packs, statistics
from readingpacks.rules import THEMES, DrawRules
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.sources.catalog import Catalog, Database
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
from tests.test_delivery import day

QUOTA_TWO_RULES = DrawRules(quota=2)


def make_export_records(*forms: tuple) -> list[tuple]:
    payload = json.dumps(
        [dict(zip(("reference", "authorZipCode", "title"), fields)) for fields in forms]
    )
    return [(1, "export.json", day(1), payload)]


def write_multi_zone_dataset(folder, **tables) -> str:
    """Write a test dataset spanning several postcode zones.

    Each theme has five forms in each of three postcodes from different zones, one in each of two other postcodes,
    and one with a null postcode.
    """
    postcodes = [*["01100", "02100", "75015"] * 5, "01200", "97139", None]
    forms = [
        form(f"{theme}-{i}", postcode, "mot")
        for theme in THEMES
        for i, postcode in enumerate(postcodes)
    ]
    registers = make_registers(
        Bourg=["01100"], Hameau=["01200"], Ville=["02100"], Muet=["03100"]
    )
    return write_tables(
        folder,
        **{"contributions": with_load_numbers(forms), "departments": [("01", "Val")]}
        | registers
        | tables,
    )


def test_refresh_rewrites_only_changed_partitions_and_recovers_from_interruption(
    spark, tmp_path
):
    initial_rows = [
        ("1-1", "01100"),
        ("1-2", "01100"),
        ("1-3", "02100"),
        ("2-1", None),
        ("2-2", ""),
        ("3-1", "75015"),
    ]
    changes = [
        ("1-1", "01100", "edited"),
        ("1-3", "01100"),
        ("2-1", None, "x" * 50_000),
        ("4-1", " 1"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        contributions=with_load_numbers(
            form(*fields)
            for fields in [("1-1", "99999"), ("9-9", "01100"), *initial_rows]
        ),
        export_records=make_export_records(*changes),
        withdrawals=[
            (1, "1-2", None),
            (2, "1-2", day(1)),
            (3, None, None),
            (4, "4-1 ", None),
        ],
    )
    output_dir = tmp_path / "out"
    index = Database(spark, output_dir).postcode_index
    with stopping_at("/postcode_index/00000002"):
        indexing.refresh_postcode_index(spark, data_dir, output_dir)
    assert tuples(index.read(), "reference", "postcode") == initial_rows
    assert Catalog(spark, output_dir).postcode_index(DrawRules()) is None

    assert tuples(indexing.refresh_postcode_index(spark, data_dir, output_dir)) == [
        ("1", "01100", 2, 1, 1, 2),
        ("1", "02100", 1, 0, 1, 0),
        ("2", None, 1, 0, 1, 0),
        ("2", "", 1, 0, 0, 1),
        ("3", "75015", 1, 0, 0, 1),
        ("4", " 1", 0, 1, 0, 1),
    ]
    rewritten_partitions = Path(index.versions.current()[-1].path).glob("zone=*")
    assert sorted(partition.name for partition in rewritten_partitions) == [
        "zone=01",
        "zone=02",
        "zone=other",
    ]
    indexing.build_postcode_index(spark, output_dir, tmp_path / "anew")
    assert tuples(index.read()) == tuples(
        Database(spark, tmp_path / "anew").postcode_index.read()
    )

    mtimes_before = get_file_mtimes(output_dir / "postcode_index")
    assert set(
        tuples(
            indexing.refresh_postcode_index(spark, data_dir, output_dir),
            "n_added",
            "n_removed",
        )
    ) == {(0, 0)}
    assert get_file_mtimes(output_dir / "postcode_index") == mtimes_before
    assert Catalog(spark, output_dir).postcode_index(DrawRules()) is not None
    assert Catalog(spark, output_dir).postcode_index(DrawRules(max_chars=9)) is None
    assert ("1-2",) not in tuples(
        draws.drawable_contributions(spark, output_dir), "reference"
    )


def test_all_tiers_select_same_rows_with_and_without_index(
    spark, tmp_path, monkeypatch
):
    ledger_entries = entries(
        [
            ("Bourg,A", "1-0"),
            ("Bourg,A", "2-2"),
            ("Hameau,A", "3-17"),
            ("01200", "4-0"),
            ("01", "1-none"),
        ]
    )
    changes = {
        "withdrawals": [(1, "1-3", None)],
        "export_records": make_export_records(("2-0", "02100")),
    }
    data_dir = write_multi_zone_dataset(
        tmp_path / "data", ledger=ledger_entries, **changes
    )
    indexing.refresh_postcode_index(spark, data_dir, tmp_path / "db", QUOTA_TWO_RULES)

    def run_top_up(output_name: str) -> list:
        return tuples(
            packs.top_up_ledger(
                spark,
                [tmp_path / "db", data_dir],
                tmp_path / output_name,
                QUOTA_TWO_RULES,
            ).dropna()
        )

    assert (
        Catalog(spark, [tmp_path / "db", data_dir]).postcode_index(QUOTA_TWO_RULES)
        is not None
    )
    rows_with_index = run_top_up("with")
    monkeypatch.setattr(Catalog, "postcode_index", lambda *_: None)
    assert run_top_up("without") == rows_with_index
    assert {row[4] for row in rows_with_index} == {1, 2, 3} and "1-3" not in {
        row[3] for row in rows_with_index
    }


@pytest.mark.parametrize(
    ("job", "key"), [(packs.area_packs, "01200"), (packs.recipient_packs, "Bourg,A")]
)
def test_local_draw_prunes_other_zone_partitions(spark, tmp_path, job, key):
    data_dir = write_multi_zone_dataset(
        tmp_path / "data", ledger=entries([(key, "1-0")])
    )
    output_dir = tmp_path / "out"
    ingest.get_or_create_corpus(Catalog(spark, data_dir), Database(spark, output_dir))
    indexing.build_postcode_index(spark, data_dir, output_dir, QUOTA_TWO_RULES)
    other_zone_files = [
        file
        for file in (output_dir / "postcode_index").rglob("*.parquet")
        if file.parent.name != "zone=01"
    ]
    for file in other_zone_files:
        file.write_bytes(b"deliberately damaged")

    with scans_of(spark, "reference") as scans:
        assert tuples(
            job(spark, data_dir, output_dir, QUOTA_TWO_RULES, only=[key]), "status"
        ) == [("complete",)]
    corpus_scans = [scan for scan in scans if "/contributions/" in scan]
    assert (
        other_zone_files
        and corpus_scans
        and all("In(load_no" in scan for scan in corpus_scans)
    )
    assert "{1-0}" in documents(spark, output_dir)[key]


@pytest.mark.parametrize("key", ["load_no", "reference"])
def test_fetch_reads_one_row_group_per_key(spark, tmp_path, key):
    load_numbers = range(20_000)
    corpus = pa.table(
        {
            "load_no": load_numbers,
            "reference": [f"1-{load_no:05d}" for load_no in load_numbers],
        }
    )
    pq.write_table(corpus, tmp_path / "corpus.parquet", row_group_size=20)
    lookup_keys = corpus.take(list(load_numbers[::200]))
    fetched_df = checkpoint_and_measure(spark.createDataFrame(lookup_keys)).fetch(
        spark.read.parquet(str(tmp_path / "corpus.parquet")), key
    )
    assert sorted(row.load_no for row in fetched_df.collect()) == list(
        load_numbers[::200]
    )
    scan = fetched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100 * 20


def test_assembling_selected_pack_uses_predicate_pushdown_and_stored_statistics(
    spark, tmp_path
):
    # Per theme, each target has one local contribution and one from another zone.
    assignments = [
        (target, f"{theme}-{i}")
        for target in ("Bourg,A", "01100")
        for theme in THEMES
        for i in (0, 2)
    ]
    data_dir = write_multi_zone_dataset(
        tmp_path / "data",
        ledger=entries([*assignments, ("Bourg,A", None), ("Bourg,A", "1-none")]),
    )
    output_dir = tmp_path / "out"
    database = Database(spark, tmp_path / "out")
    ingest.get_or_create_corpus(Catalog(spark, data_dir), database)
    for name in ("recipients", "district_communes", "postal_communes", "ledger"):
        database.table(name).replace(Catalog(spark, data_dir)[name])
    statistics.district_ranks(spark, output_dir, output_dir)
    indexing.build_postcode_index(spark, data_dir, output_dir, QUOTA_TWO_RULES)

    with scans_of(spark, "struct") as scans:
        selected_packs = tuples(
            packs.assemble_packs(
                spark, data_dir, output_dir, QUOTA_TWO_RULES, only=["Bourg,A", "Nul,B"]
            )
        )
    for table, filter_key in (
        ("contributions", "load_no,"),
        ("current_keys", "reference,"),
        ("ledger", "target_id,"),
    ):
        pushed_filters = [
            scan.partition("PushedFilters")[2]
            for scan in scans
            if f"/{table}/" in scan and ":string" in scan
        ]
        assert pushed_filters and all(
            f"In({filter_key}" in predicates for predicates in pushed_filters
        ), table

    all_packs = tuples(
        packs.assemble_packs(spark, data_dir, tmp_path / "scanned", QUOTA_TWO_RULES)
    )
    assert selected_packs == [row for row in all_packs if row[0] == "Bourg,A"]
    assert documents(spark, output_dir) == {
        "Bourg,A": documents(spark, tmp_path / "scanned")["Bourg,A"]
    }

    database.table("contributions").append(
        database.table("contributions").read().limit(0)
    )
    assert [
        Catalog(spark, output_dir).derived(name)
        for name in ("current_keys", "recipient_authors")
    ] == [None, None]
