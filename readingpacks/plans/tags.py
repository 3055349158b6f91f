"""Reports on the volunteers' annotations."""

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import annotations
from readingpacks.sources.catalog import Catalog, Folders


def tag_totals(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute weighted tag totals for each question."""
    return annotations.tag_totals(Catalog(spark, data_dir)["annotations"])


def district_top_tags(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the top three tags for each district and theme."""
    catalog = Catalog(spark, data_dir)
    return annotations.top_tags(
        catalog["annotations"], catalog["contributions"], catalog.registers()
    )


def annotation_consensus(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Select one tag per annotated answer by majority vote, and report inter-annotator agreement."""
    return annotations.consensus(Catalog(spark, data_dir)["annotations"])


def annotation_coverage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count each question's annotated answers, and the orphaned annotations that match no answer."""
    catalog = Catalog(spark, data_dir)
    return annotations.coverage(catalog["annotations"], catalog["contributions"])


def annotator_reliability(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate each annotator's reliability from their agreement with other reliable annotators."""
    return annotations.annotator_reliability(Catalog(spark, data_dir)["annotations"])
