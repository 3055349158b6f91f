"""Approximate statistics, each computed in one pass with bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import sketches
from readingpacks.sources.catalog import Catalog, Database, Folders


def approx_district_authors(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the number of distinct authors per district and theme."""
    catalog = Catalog(spark, data_dir)
    return sketches.district_authors(catalog["contributions"], catalog.registers())


def approx_author_rollup(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write daily ``author_sketches``, and roll them up to estimate the authors per week, department and country."""
    daily_sketches = sketches.daily_author_sketches(
        Catalog(spark, data_dir)["contributions"]
    )
    return sketches.author_rollup(
        Database(spark, output_dir)
        .table("author_sketches")
        .replace(daily_sketches)
        .read()
    )


def approx_length_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate contribution length quantiles per theme, to plan reading time."""
    return sketches.length_quantiles(Catalog(spark, data_dir).spread("contributions"))


def approx_frequent_words(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the most frequent words in each theme."""
    return sketches.frequent_words(Catalog(spark, data_dir)["contributions"])
