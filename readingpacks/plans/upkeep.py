"""Table compaction, to keep reads fast after many merges, draws and withdrawals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.lineage import empty_dataframe
from readingpacks.sources.catalog import Catalog, Database, Folders

COMPACTABLE_TABLES = ("contributions", "ledger", "meeting_docs")

_REPORT_SCHEMA = "table_name string, n_parts int, n_rows_before bigint, n_rows_after bigint, obsolete array<string>"


def _compact_table(database: Database, name: str) -> DataFrame:
    """Compact one table and return its report row.

    The old rows are counted eagerly, so the report can still be evaluated after the obsolete folders are deleted.
    """
    table = database.table(name)
    n_parts = len(table.versions.current())
    n_rows = table.unmerged().count()
    compacted = table.compact().unmerged()
    return compacted.agg(
        lit(name), lit(n_parts), lit(n_rows), count("*"), lit(table.versions.obsolete())
    )


def compact_database(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Compact the output's corpus, ledger and meeting reports into one part each, and list the obsolete folders.

    Every merge, draw and withdrawal appends a part to a table. Corpus reports then need a shuffle to find the latest
    versions, and reading a single pack has to scan every part. Compacted tables return the same data without that
    shuffle, and each corpus or ledger file covers a single range of load numbers or targets.

    Returns one row for each of these tables that exists in the output: its ``n_parts`` and stored row count before
    compaction, its row count after, and its ``obsolete`` folders. Nothing is deleted, and single-part tables are not
    rewritten.

    The ranks and the postcode index remain valid if and only if they were up to date. An interrupted run leaves every
    table readable and is safe to retry, but the ranks and the index may then need to be rebuilt.
    """
    database = Database(spark, output_dir)
    catalog = Catalog(spark, Catalog(spark, data_dir).after(database))
    with catalog.keeping_derived(database, rules):
        reports = [
            _compact_table(database, name)
            for name in COMPACTABLE_TABLES
            if database.table(name).exists()
        ]
    return reduce(DataFrame.union, reports, empty_dataframe(spark, _REPORT_SCHEMA))
