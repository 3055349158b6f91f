"""Data-quality reports on the stored contributions."""

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import quality
from readingpacks.sources.catalog import Catalog, Folders
from readingpacks.sources.delimited import read_authors
from readingpacks.sources.quarantine import get_valid_records


def contribution_versions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find contributions that were loaded more than once, and classify them as duplicates, edits or ID conflicts."""
    return quality.find_reloaded_contributions(
        Catalog(spark, data_dir)["contributions"]
    )


def postcode_quality(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Validate the postcodes that authors declared, and report those that map to no representative."""
    catalog = Catalog(spark, data_dir)
    return quality.postcode_report(catalog["contributions"], catalog.registers())


def author_reconciliation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Reconcile the authors in the CSV exports with those in the stored contributions."""
    catalog = Catalog(spark, data_dir)
    return quality.reconcile_authors(
        get_valid_records(read_authors(catalog.spread("csv_files"))),
        catalog["contributions"],
    )


def characters_lost(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the characters that text cleaning removes from titles and answers, to measure data loss in the packs."""
    return quality.lost_character_counts(Catalog(spark, data_dir)["contributions"])
