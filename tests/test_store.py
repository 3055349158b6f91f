"""Tests that table writes are atomic, so readers never see partial data."""

import pytest
from pyspark.sql import functions as F

from readingpacks.sources import store
from readingpacks.sources.catalog import Catalog, Database
from readingpacks.sources.filesystem import Location
from readingpacks.sources.store import Table
from tests.support import stopping_at, tuples, write_tables

SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_reads_have_snapshot_isolation(spark, tmp_path, rows):
    table = Table(Location(spark, tmp_path), SCHEMA)
    empty_df = table.read()
    first_df = table.replace(rows(("a", 1))).append(rows(("b", 2))).read()
    second_df = table.replace(rows(("c", 3))).read()
    assert (tuples(empty_df), tuples(first_df), tuples(second_df)) == (
        [],
        [("a", 1), ("b", 2)],
        [("c", 3)],
    )


def test_uncommitted_write_is_ignored(spark, tmp_path, rows):
    table = Table(Location(spark, tmp_path), SCHEMA).replace(rows(("a", 1)))
    with stopping_at("full"):
        table.replace(rows(("lost", 2)))
    assert tuples(table.append(rows(("b", 3))).read()) == [("a", 1), ("b", 3)]
    assert table.versions.obsolete() == [f"{tmp_path}/00000002-full"]


def test_upserts_are_idempotent_across_compaction_and_replays(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MIN_PARTS_TO_COMPACT", 2)
    table = Table(Location(spark, tmp_path), SCHEMA, add_up)
    for batch_id in (1, 1, 2, 11, 11, 1, 12):
        table.upsert(rows(("a", 1), ("a", 1), (f"b{batch_id}", 1)), batch_id)
    assert tuples(table.read()) == [
        ("a", 8),
        ("b1", 1),
        ("b11", 1),
        ("b12", 1),
        ("b2", 1),
    ]
    assert len(table.versions.current()) == 2


def test_csv_round_trip_preserves_leading_zeros_whitespace_quotes_and_nulls(
    spark, tmp_path
):
    values = ["007", " é ", 'a,"b"', "two\r\nlines", "back\\slash\\", "", None]
    df = spark.createDataFrame([(value, i) for i, value in enumerate(values)], SCHEMA)
    export = Database(spark, tmp_path).export("values")
    export.replace(df)
    assert tuples(export.read(SCHEMA)) == tuples(df)


def test_catalog_resolves_table_from_first_matching_directory(spark, tmp_path):
    fallback_dir = write_tables(
        tmp_path / "plain", departments=[("01", "Val")], ledger=[(1, "01", "1-1")]
    )
    Database(spark, tmp_path / "stored").table("ledger").create_if_missing()
    catalog = Catalog(spark, [tmp_path / "stored", fallback_dir])
    assert (tuples(catalog["ledger"]), tuples(catalog["departments"])) == (
        [],
        [("01", "Val")],
    )
    with pytest.raises(FileNotFoundError, match="departments"):
        Catalog(spark, tmp_path / "stored")["departments"]
