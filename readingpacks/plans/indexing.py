"""Build and refresh the postcode index, which lets single packs be drawn without scanning the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit

from readingpacks.operators import standing
from readingpacks.operators.corpus import current_with_theme, with_size
from readingpacks.plans import ingest, statistics
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.concurrency import run_concurrently
from readingpacks.scale.lineage import checkpoint
from readingpacks.sources.catalog import Catalog, Database, Folders


def _index(database: Database, catalog: Catalog, rules: DrawRules) -> DataFrame:
    """Sync the database's postcode index with the catalog's corpus, and return its entries."""
    index = database.postcode_index
    withdrawn = catalog.withdrawn()
    entries = current_with_theme(
        with_size(catalog.all_versions()), "postcode", "payload_chars"
    )
    entries = entries.filter(col("payload_chars") < rules.max_chars)
    entries = (
        entries
        if withdrawn is None
        else entries.join(withdrawn, "reference", "left_anti")
    )
    author_postcodes = (
        catalog["contributions"]
        .dropna(subset="author_id")
        .select("postcode")
        .distinct()
    )
    run_concurrently(
        catalog.spark,
        lambda: index.update(checkpoint(entries)),
        lambda: database.table("heard_postcodes").replace_if_different(
            author_postcodes
        ),
    )
    catalog.vouch_for_index(index, rules)
    return index.read()


def _write_lookup_tables(database: Database, catalog: Catalog) -> None:
    """Write the other corpus lookup tables that a single pack needs: keys by reference, and cover statistics."""

    def build_current_keys() -> DataFrame:
        return current_with_theme(
            catalog.all_versions(), "postcode"
        ).repartitionByRange("reference")

    def build_cover_stats() -> DataFrame:
        return statistics.recipient_covers(catalog.spark, catalog.folders)

    run_concurrently(
        catalog.spark,
        lambda: catalog.derive(database, "current_keys", build_current_keys),
        lambda: catalog.derive(database, "recipient_authors", build_cover_stats),
    )


def build_postcode_index(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the ``postcode_index`` for the current corpus, and count its entries per theme and postcode.

    Draws use the index until the stored corpus changes or a contribution is reinstated. Their results are the same as
    without it, but they read only their targets' zones. An index of a plain table is not used, because in-place changes
    to the table could go undetected. The ``current_keys`` and ``recipient_authors`` tables are written with the index.
    They avoid a corpus scan when a single pack contains a contribution from another zone, and when its cover is built.
    """
    database = Database(spark, output_dir)
    catalog = Catalog(spark, Catalog(spark, data_dir).after(database))
    entries = _index(database, catalog, rules)
    _write_lookup_tables(database, catalog)
    return entries.groupBy("theme", "postcode").agg(count("*").alias("n_entries"))


def refresh_postcode_index(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply new exports and withdrawals to the ``postcode_index``, and count the changes per theme and postcode.

    A missing index is first built from the pre-merge corpus. Only changed zones are rewritten, from stored keys and
    sizes. The requests in ``withdrawals`` are persisted to the ``standing`` table, so later draws in this directory
    exclude those contributions, with or without the index. Run ``withdraw_contributions`` to remove their assignments.
    """
    database = Database(spark, output_dir)
    catalog = Catalog(spark, Catalog(spark, data_dir).after(database))
    ingest.get_or_create_corpus(catalog, database)
    old_index = (
        database.postcode_index.read()
        if database.postcode_index.exists()
        else _index(database, catalog, rules)
    )
    ingest.merge_contribution_exports(spark, data_dir, database.location.path)
    status_table = database.table("standing")
    status_updates = standing.status_from_withdrawals(catalog.or_empty("withdrawals"))
    status_table.replace_if_different(
        standing.merged(status_table.read(), status_updates)
    )
    new_index = _index(database, catalog, rules)
    _write_lookup_tables(database, catalog)

    snapshots = old_index.withColumn("is_after", lit(False)).union(
        new_index.withColumn("is_after", lit(True))
    )
    in_old_index = ~bool_and("is_after")
    in_new_index = bool_or("is_after")
    entries = snapshots.groupBy("theme", "postcode", "reference").agg(
        in_old_index.alias("before"), in_new_index.alias("after")
    )
    return entries.groupBy("theme", "postcode").agg(
        count_if("before").alias("n_before"),
        count_if(~col("before")).alias("n_added"),
        count_if(~col("after")).alias("n_removed"),
        count_if("after").alias("n_after"),
    )
