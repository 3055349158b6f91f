"""Withdrawal workflows that run jobs in sequence on shared directories. People, texts and corrupt files are synthetic."""

import gzip
import json

import pyarrow.parquet as pq

from readingpacks.plans import (
    assignments,
    delivery,
    draws,
    indexing,
    ingest,
    packs,
    withdrawals,
)
from readingpacks.rules import THEMES
from readingpacks.sources.catalog import Catalog, Database
from tests.support import (
    documents,
    entries,
    get_file_mtimes,
    form,
    with_load_numbers,
    records,
    stopping_at,
    tuples,
)
from tests.test_delivery import QUOTA_ONE_RULES, day, make_pack_entries, town


def make_export_records(**answers: str) -> list[tuple]:
    forms = [
        {
            "reference": reference,
            "authorZipCode": "01100",
            "responses": [{"formattedValue": answer}],
        }
        for reference, answer in answers.items()
    ]
    return [(1, "export.json", day(1), json.dumps(forms))]


def with_row_numbers(*rows: tuple) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def references(df) -> set[str]:
    return {reference for (reference,) in tuples(df, "reference")}


def test_superseded_and_withdrawn_content_stays_excluded_from_later_jobs(
    spark, tmp_path
):
    data = town(
        tmp_path / "data",
        export_records=make_export_records(**{"3-0": "revu"}),
        withdrawals=with_row_numbers(("1-0", None)),
    )
    out = tmp_path / "out"
    delivery.reissue_outdated_packs(spark, data, out, QUOTA_ONE_RULES)
    withdrawals.withdraw_contributions(spark, data, out, QUOTA_ONE_RULES)

    sources = [out, data]
    assert references(assignments.unassigned_pool(spark, sources, QUOTA_ONE_RULES)) == {
        f"{theme}-2" for theme in THEMES
    }
    assert references(draws.exclusive_draw(spark, sources, QUOTA_ONE_RULES)) == {
        f"{theme}-2" for theme in THEMES
    }
    assert ("Bourg,A", "1", 1, 1, 0) in tuples(
        draws.recipient_supply(spark, sources, QUOTA_ONE_RULES)
    )
    assert ("01100", "1", "01", 1, 1, "own") in tuples(
        draws.area_supply(spark, sources, QUOTA_ONE_RULES)
    )
    assert "1-0" not in references(
        draws.whole_corpus_reading_plan(spark, sources, QUOTA_ONE_RULES)
    )

    packs.assemble_packs(spark, data, out, QUOTA_ONE_RULES)
    text = documents(spark, out)["Bourg,A"]
    assert "Revu" in text and "{1-1}" in text and "{1-0}" not in text

    mtimes_before = get_file_mtimes(out)
    superseded_df = delivery.superseded_documents(spark, data, out)
    assert tuples(superseded_df, "target_id", "edition", "reason", "withdrawn") == [
        (target_id, *edition, ["1-0"])
        for target_id in ("Bourg,A", "guest")
        for edition in ((1, "reissued"), (2, "withdrawn"))
    ]
    assert get_file_mtimes(out) == mtimes_before
    first, *remaining = records(superseded_df)
    assert all(
        (out / row["location"]).stat().st_size == row["n_bytes"] for row in remaining
    )
    (out / first["location"]).unlink()
    assert len(records(delivery.superseded_documents(spark, sources))) == len(remaining)


def test_pack_update_applies_all_changes_resumes_after_crash_and_is_idempotent(
    spark, tmp_path
):
    # The export puts "crowded" over quota for one theme and supplies the contribution "late" was missing.
    assigned_pairs = [
        *make_pack_entries("Bourg,A", 0),
        *make_pack_entries("guest", 2),
        *make_pack_entries("crowded", 1),
        ("crowded", "4-9"),
        ("gone", "1-0"),
    ]
    data = town(
        tmp_path / "data",
        ledger=entries(
            [*assigned_pairs, *make_pack_entries("late", 1)[:3], ("late", "4-9")]
        ),
        export_records=make_export_records(
            **{"3-0": "revu " * 300, "4-9": "neuf " * 150}
        ),
        withdrawals=with_row_numbers(("1-0", day(2)), ("2-2", day(2))),
        reinstatements=with_row_numbers(("1-0", day(2)), ("2-2", day(3))),
    )
    out = tmp_path / "out"
    packs.assemble_packs(spark, data, out, QUOTA_ONE_RULES)
    old_docs = documents(spark, out)
    with stopping_at("/packs/00000002"):
        delivery.update_published_packs(spark, data, out, QUOTA_ONE_RULES)
    assert documents(spark, out) == {"guest": old_docs["guest"]}
    ledger_mtimes = get_file_mtimes(out / "ledger")

    report = tuples(delivery.update_published_packs(spark, data, out, QUOTA_ONE_RULES))
    assert report == [
        ("Bourg,A", 1, 1, 2, 1, 0, "complete", 2),
        ("crowded", 0, 0, 1, 0, 0, "off_quota", 1),
        ("gone", 1, 0, 0, 0, 0, "off_quota", 0),
        ("guest", 0, 0, 0, 0, 0, "complete", 0),
        ("late", 0, 0, 1, 0, 0, "complete", 1),
    ]
    new_docs = documents(spark, out)
    assert (
        sorted(new_docs) == ["Bourg,A", "guest", "late"]
        and new_docs["guest"] == old_docs["guest"]
        and "revu" in new_docs["Bourg,A"]
    )
    assert get_file_mtimes(out / "ledger") == ledger_mtimes
    assert tuples(
        delivery.superseded_documents(spark, data, out), "target_id", "reason"
    ) == [
        *[(None, "abandoned")] * 2,
        ("Bourg,A", "withdrawn"),
        ("crowded", "off_quota"),
    ]

    def get_table_mtimes() -> list:
        return [
            get_file_mtimes(out / name)
            for name in ("contributions", "ledger", "packs", "finished_packs")
        ]

    mtimes_before = get_table_mtimes()
    assert (
        tuples(delivery.update_published_packs(spark, data, out, QUOTA_ONE_RULES))
        == report
        and get_table_mtimes() == mtimes_before
    )


def test_reinstated_contribution_returns_to_pool_and_can_be_withdrawn_again(
    spark, tmp_path
):
    withdrawal_requests = [
        ("1-0", day(1)),
        ("1-0", day(2)),
        ("2-0", day(2)),
        ("3-0", None),
        ("4-2", None),
    ]
    reinstatements = [
        ("1-0", None),
        ("1-0", day(3)),
        ("2-0", day(2)),
        ("3-0", None),
        ("4-2", day(1)),
    ]
    reinstatements += [("4-0", None), ("x", None), (None, day(1))]
    data = town(
        tmp_path / "data",
        withdrawals=with_row_numbers(*withdrawal_requests),
        reinstatements=with_row_numbers(*reinstatements),
    )
    out = tmp_path / "out"
    packs.assemble_packs(spark, data, out, QUOTA_ONE_RULES)
    with stopping_at("/ledger/00000003"):
        withdrawals.reinstate_contributions(spark, data, out, QUOTA_ONE_RULES)
    ledger_after_withdrawal = tuples(Catalog(spark, out)["ledger"])
    indexing.refresh_postcode_index(spark, data, out, QUOTA_ONE_RULES)

    report = tuples(
        withdrawals.reinstate_contributions(spark, data, out, QUOTA_ONE_RULES)
    )
    assert report == [
        ("1-0", day(2), day(3), "reinstated", 2, True),
        ("2-0", day(2), day(2), "still_withdrawn", 2, False),
        ("3-0", None, None, "still_withdrawn", 2, False),
        ("4-0", None, None, "not_withdrawn", 0, True),
        ("4-2", None, day(1), "reinstated", 0, True),
        ("x", None, None, "not_withdrawn", 0, False),
    ]
    assert tuples(Catalog(spark, out)["ledger"]) == ledger_after_withdrawal and list(
        documents(spark, out)
    ) == ["01100"]
    assert references(assignments.unassigned_pool(spark, [out, data])) == {
        "1-0",
        *(f"{theme}-2" for theme in THEMES),
    }
    assert Catalog(spark, out).postcode_index(QUOTA_ONE_RULES) is None
    mtimes_before = get_file_mtimes(out)
    assert (
        tuples(withdrawals.reinstate_contributions(spark, data, out, QUOTA_ONE_RULES))
        == report
    )
    assert get_file_mtimes(out) == mtimes_before

    ledger = Database(spark, out).ledger
    new_entries = enumerate(
        [("guest", "1-0"), ("guest", "2-2"), ("guest", "3-2")], ledger.last_entry() + 1
    )
    ledger.append(
        spark.createDataFrame(
            [(entry_no, *pair) for entry_no, pair in new_entries], ledger.read().schema
        )
    )
    packs.assemble_packs(spark, data, out, QUOTA_ONE_RULES)
    assert "{1-0}" in documents(spark, out)["guest"]
    newer_data = town(tmp_path / "newer", withdrawals=with_row_numbers(("1-0", day(4))))
    withdrawals.withdraw_contributions(spark, newer_data, out, QUOTA_ONE_RULES)
    assert "1-0" not in references(ledger.read()) and "guest" not in documents(
        spark, out
    )


def write_erasure_dataset(data_dir, *withdrawal_requests: tuple) -> str:
    def make_gzipped_pack(*pack_references: str) -> bytes:
        return gzip.compress(
            "\n".join(
                rf"N\degree {reference} (lecture" for reference in pack_references
            ).encode()
        )

    file_contents = [
        make_gzipped_pack("1-0", "1-0", "1-1"),
        make_gzipped_pack("1-2", "1-00"),
        make_gzipped_pack("1-0")[:-3],
        None,
        make_gzipped_pack("1-1"),
    ]
    return town(
        data_dir,
        contributions=with_load_numbers(
            form(key, None, f"text {key}") for key in ("1-0", "1-0", "1-1", "1-2", None)
        ),
        annotations=[
            {"reference": reference} for reference in ("1-0", "1-0", "1-0", "1-2", None)
        ],
        pack_files=with_row_numbers(*(("guest", content) for content in file_contents)),
        export_records=make_export_records(**{"1-0": "again"}),
        withdrawals=with_row_numbers(*withdrawal_requests),
        reinstatements=with_row_numbers(("1-2", day(2))),
    )


def test_erasure_purges_only_withdrawn_data_even_after_crash(
    spark, tmp_path, as_if_large
):
    withdrawal_requests = [
        ("1-0", None),
        ("1-0", None),
        ("1-1", None),
        ("1-2", day(1)),
        ("x", None),
        (None, None),
    ]
    data = write_erasure_dataset(tmp_path / "data", *withdrawal_requests)
    out = tmp_path / "out"
    input_mtimes = get_file_mtimes(data)
    with stopping_at("/annotations/"):
        withdrawals.erase_withdrawn_contributions(spark, data, out)
    report = tuples(withdrawals.erase_withdrawn_contributions(spark, data, out))
    assert report == [("1-0", 2, 3, 1), ("1-1", 1, 0, 2), ("x", 0, 0, 0)]

    catalog = Catalog(spark, out)
    assert (
        references(catalog["contributions"])
        == references(catalog["annotations"])
        == {"1-2", None}
    )
    assert tuples(catalog["pack_files"], "file_no") == [(2,), (3,), (4,)]
    assert tuples(catalog["unchecked_files"], "file_no") == [(3,), (4,)]
    parquet_contents = "".join(
        repr(pq.ParquetFile(file).read().to_pylist()) for file in out.rglob("*.parquet")
    )
    assert (
        "text 1-2" in parquet_contents
        and "text 1-0" not in parquet_contents
        and get_file_mtimes(data) == input_mtimes
    )

    mtimes_before = get_file_mtimes(out)
    assert (
        tuples(withdrawals.erase_withdrawn_contributions(spark, data, out)) == report
        and get_file_mtimes(out) == mtimes_before
    )
    assert references(ingest.merge_contribution_exports(spark, data, out)) == {"1-2"}


def test_subsequent_erasure_reports_superseded_directories(spark, tmp_path):
    out = tmp_path / "out"
    withdrawals.erase_withdrawn_contributions(
        spark, write_erasure_dataset(tmp_path / "first", ("1-0", None)), out
    )
    report_df = withdrawals.erase_withdrawn_contributions(
        spark, write_erasure_dataset(tmp_path / "second", ("1-1", None)), out
    )
    assert tuples(report_df) == [("1-0", 2, 3, 1), ("1-1", 1, 0, 1)]
    superseded_dirs = [
        (f"{out}/{name}/00000001-full",) for name in ("contributions", "pack_files")
    ]
    assert tuples(Catalog(spark, out)["erasure_leftovers"]) == superseded_dirs
