"""Text processing jobs for contributions."""

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import corpus, rendering
from readingpacks.sources.catalog import Catalog, Folders
from readingpacks.templates import DEFAULT_TEMPLATE, BlockTemplate


def clean_answers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Clean up curly quotes, control characters and HTML entities in answers, with Latin-1 and full Unicode output."""
    return corpus.cleaned_answers(Catalog(spark, data_dir).spread("contributions"))


def typeset_answers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Prepare each answer for typesetting: escape it, normalise it and split it into sentences."""
    return corpus.typeset_answers(Catalog(spark, data_dir).spread("contributions"))


def classify_answers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Flatten current contributions into their non-empty answers, classified as follow-up, yes/no or free text."""
    return corpus.classified_answers(Catalog(spark, data_dir)["contributions"])


def reading_times(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the reading time of each current contribution."""
    return corpus.reading_times(Catalog(spark, data_dir).spread("contributions"))


def corpus_reading_effort(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute corpus size and estimated reading time for one person, per theme and overall."""
    return corpus.reading_effort(Catalog(spark, data_dir).spread("contributions"))


def question_response_rates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the response rate and answer length for each question."""
    return corpus.response_rates(Catalog(spark, data_dir)["contributions"])


def render_contributions(
    spark: SparkSession,
    data_dir: Folders,
    template: BlockTemplate = DEFAULT_TEMPLATE.block,
) -> DataFrame:
    """Render each current contribution as one block of a pack: heading, details, questions and answers."""
    contributions = Catalog(spark, data_dir).spread("contributions")
    current_forms = corpus.get_current_forms(
        contributions, "title", "postcode", "published_at", "responses"
    )
    return rendering.render_blocks(current_forms, template).select(
        "reference",
        "title",
        "postcode",
        "published_day",
        "reading_label",
        "passages",
        "block",
    )
