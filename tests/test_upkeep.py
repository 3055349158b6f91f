"""Compaction changes a table's file layout without changing the data jobs read. All people and texts are fictional."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from readingpacks.plans import indexing, ingest, statistics, withdrawals
from readingpacks.plans.upkeep import compact_database
from readingpacks.sources.catalog import Catalog, Database
from readingpacks.sources.store import ROWS, Table
from tests.support import (
    entries,
    get_file_mtimes,
    form,
    with_load_numbers,
    settings,
    stopping_at,
    tuples,
    write_tables,
)
from tests.test_delivery import day
from tests.test_postcode_index import (
    QUOTA_TWO_RULES,
    write_multi_zone_dataset,
    make_export_records,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
COUNT_COLUMNS = ("table_name", "n_parts", "n_rows_before", "n_rows_after")


def read_column_per_file(table: Table, column: str) -> list[list]:
    (part,) = table.versions.current()
    return sorted(
        pq.ParquetFile(file).read()[column].to_pylist()
        for file in Path(part.path, ROWS).glob("*.parquet")
    )


def test_corpus_compaction_survives_crash_and_gives_same_rows_without_shuffle(
    spark, tmp_path, as_if_large
):
    forms = with_load_numbers(form(f"1-{i}", "01100", "mot") for i in range(60))
    exports = make_export_records(
        ("1-7", "02100", "edited"), ("2-1", None), ("2-1", "75015")
    )
    data = write_tables(tmp_path / "data", contributions=forms, export_records=exports)
    out = tmp_path / "db"
    ingest.merge_contribution_exports(spark, data, out)
    corpus = Database(spark, out).corpus
    rows_before = tuples(corpus.read())
    old_part_paths = [part.path for part in corpus.versions.current()]

    with stopping_at("/contributions/00000003"):
        compact_database(spark, data, out)
    assert tuples(corpus.read()) == rows_before
    with settings(spark, NO_COALESCE_CONF):
        report_df = compact_database(spark, data, out)
    for file in (
        file for path in old_part_paths for file in Path(path).rglob("*.parquet")
    ):
        file.write_bytes(b"deliberately damaged")
    assert tuples(report_df) == [
        (
            "contributions",
            2,
            62,
            61,
            [*old_part_paths, f"{out}/contributions/00000003-full"],
        )
    ]
    assert tuples(corpus.read()) == rows_before
    assert (
        "Exchange" not in corpus.read()._jdf.queryExecution().executedPlan().toString()
    )
    load_nos_per_file = read_column_per_file(corpus, "load_no")
    assert len(load_nos_per_file) > 1 and all(
        max(prev) < min(curr) for prev, curr in pairwise(load_nos_per_file)
    )

    mtimes_before = get_file_mtimes(out / "contributions")
    ingest.merge_contribution_exports(spark, data, out)
    assert tuples(compact_database(spark, data, out), *COUNT_COLUMNS) == [
        ("contributions", 1, 61, 61)
    ]
    assert get_file_mtimes(out / "contributions") == mtimes_before


def test_compaction_keeps_duplicates_until_load_is_merged(spark, tmp_path):
    exports = make_export_records(("1-1", "01100"), ("1-1", "02100"), (None, "75015"))
    data = write_tables(tmp_path / "data", export_records=exports)
    out = tmp_path / "db"
    ingest.ingest_contributions(spark, data, out)
    assert tuples(compact_database(spark, data, out)) == [
        ("contributions", 1, 3, 3, [])
    ]
    ingest.merge_contribution_exports(spark, data, out)
    assert tuples(compact_database(spark, data, out), *COUNT_COLUMNS) == [
        ("contributions", 2, 3, 1)
    ]
    assert tuples(Database(spark, out).corpus.read(), "reference", "postcode") == [
        ("1-1", "02100")
    ]


def test_compaction_preserves_quarantined_records(spark, tmp_path):
    exports = [
        *make_export_records(("1-1", "01100")),
        (2, "export.json", day(1), '{"deliberately": "cut'),
    ]
    data = write_tables(tmp_path / "data", export_records=exports)
    out = tmp_path / "db"
    ingest.ingest_contributions(spark, data, out)
    ingest.merge_contribution_exports(spark, data, out)
    corpus = Database(spark, out).corpus
    quarantined_rows = tuples(corpus.quarantine())
    assert (
        len(quarantined_rows) == 1
        and tuples(corpus.compact().quarantine()) == quarantined_rows
    )


def test_compaction_preserves_ledger_history_and_leaves_stale_index_unused(
    spark, tmp_path
):
    ledger_entries = entries(
        [("Bourg,A", "1-0"), ("Bourg,A", "1-3"), ("Ville,A", "1-0"), ("Ville,A", None)]
    )
    withdrawal_requests = [(1, "1-0", day(1)), (2, "1-3", day(1))]
    data = write_multi_zone_dataset(
        tmp_path / "data",
        ledger=ledger_entries,
        withdrawals=withdrawal_requests,
        reinstatements=[(1, "1-0", day(2))],
    )
    out = tmp_path / "db"
    database = Database(spark, out)
    catalog = Catalog(spark, [out, data])
    ingest.get_or_create_corpus(catalog, database)
    withdrawals.withdraw_contributions(spark, data, out, QUOTA_TWO_RULES)
    indexing.build_postcode_index(spark, data, out, QUOTA_TWO_RULES)
    assert catalog.postcode_index(QUOTA_TWO_RULES) is not None
    withdrawals.reinstate_contributions(spark, data, out, QUOTA_TWO_RULES)

    def snapshot_ledger() -> list:
        ledger = database.ledger
        return [
            *map(
                tuples,
                (ledger.read(), ledger.targets(), ledger.standing(), ledger.removals()),
            ),
            ledger.last_entry(),
        ]

    snapshot_before = snapshot_ledger()
    compact_database(spark, data, out, QUOTA_TWO_RULES)
    assert (
        len(database.ledger.versions.current()) == 1
        and all(snapshot_before)
        and snapshot_ledger() == snapshot_before
    )
    assert (
        tuples(catalog.withdrawn()) == [("1-3",)]
        and catalog.postcode_index(QUOTA_TWO_RULES) is None
    )


def test_compaction_clusters_ledger_by_target_and_splits_skewed_target(spark, tmp_path):
    ledger = Database(spark, tmp_path).ledger
    entries_df = spark.range(3000).selectExpr(
        "id AS entry_no", "if(id % 3 = 0, '75', id % 70 || '') AS target_id"
    )
    for part in range(2):
        ledger.append(
            entries_df.filter(f"entry_no % 2 = {part}").selectExpr(
                "*", "'1-' || entry_no AS reference"
            )
        )
    with settings(spark, NO_COALESCE_CONF):
        targets_per_file = read_column_per_file(ledger.compact(), "target_id")
    assert (
        sum(map(len, targets_per_file)) == 3000
        and max(map(len, targets_per_file)) < 600
    )
    assert all(max(prev) <= min(curr) for prev, curr in pairwise(targets_per_file))


def test_index_and_ranks_remain_valid_after_compaction(spark, tmp_path):
    data = write_multi_zone_dataset(
        tmp_path / "data", export_records=make_export_records(("2-0", "02100"))
    )
    out = tmp_path / "db"
    database = Database(spark, out)
    catalog = Catalog(spark, [out, data])
    for name in ("recipients", "district_communes", "postal_communes"):
        database.table(name).replace(catalog[name])
    ingest.merge_contribution_exports(spark, data, out)
    statistics.district_ranks(spark, [out, data], out)
    indexing.build_postcode_index(spark, data, out, QUOTA_TWO_RULES)

    assert tuples(
        compact_database(spark, data, out, QUOTA_TWO_RULES), *COUNT_COLUMNS
    ) == [("contributions", 2, 73, 72)]
    assert all(
        catalog.derived(name) is not None
        for name in ("ranks", "current_keys", "recipient_authors")
    )
    key_columns = ("reference", "postcode", "load_no")
    assert tuples(
        catalog.postcode_index(QUOTA_TWO_RULES).read(), *key_columns
    ) == tuples(database.corpus.unmerged(), *key_columns)
