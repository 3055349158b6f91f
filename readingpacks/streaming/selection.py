"""Streaming views of the draw candidates. Both queries bound their state to ``rules.quota`` records per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct, when

from readingpacks.functions.codes import (
    PACK_DEPARTMENTS,
    department_of,
    has_theme,
    extract_theme,
)
from readingpacks.functions.dates import parse_published_timestamp
from readingpacks.functions.forms import is_payload_shorter_than
from readingpacks.operators.draw import CHAPTER_KEYS
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.ranking import top_n_per_group
from readingpacks.scale.sampling import lot
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.streaming.runner import run_available_now, build_batch_writer


def _read_themed_stream(catalog: Catalog) -> DataFrame:
    reference = col("reference")
    return (
        catalog.stream("contributions")
        .filter(has_theme(reference))
        .withColumn("theme", extract_theme(reference))
    )


def stream_area_samples(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a uniform sample per department and theme in ``area_samples``.

    Keeps the contributions with the lowest deterministic sampling keys, so arrival order and duplicates have no effect.
    """
    database = Database(spark, output_dir)
    samples_table = database.table("area_samples")
    group_keys = ["department", "theme"]
    candidates_df = (
        _read_themed_stream(Catalog(spark, data_dir))
        .withColumn("department", department_of(col("postcode")))
        .filter(
            col("department").isin(*PACK_DEPARTMENTS)
            & is_payload_shorter_than(rules.max_chars)
        )
        .select(*group_keys, "reference")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = samples_table.read().drop("slot").union(batch_df).distinct()
        sort_keys = [lot(rules.seed, "sample", "department", "reference"), "reference"]
        samples_table.replace(
            top_n_per_group(merged_df, group_keys, sort_keys, rules.quota, "slot"),
            batch_id,
        )

    run_available_now(
        database, area_samples=build_batch_writer(candidates_df, process_batch)
    )
    return samples_table.read()


def _get_earliest_rows(df: DataFrame, group_keys: list[str], n: int) -> DataFrame:
    deduplicated_df = df.groupBy(*group_keys, "reference").agg(
        F.min("time").alias("time")
    )
    return top_n_per_group(
        deduplicated_df, group_keys, ["time", "reference"], n, "place"
    ).drop("place")


def stream_quota_reached(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Track each district's chapter quotas in ``quota_status``: the remaining count and when the quota was reached.

    Both depend only on a chapter's earliest contributions, so only those are kept as state.
    """
    catalog = Catalog(spark, data_dir)
    database = Database(spark, output_dir)
    status_table = database.table("quota_status")
    links_df = catalog.registers().recipient_links
    timestamped_df = _read_themed_stream(catalog).select(
        "postcode",
        "theme",
        "reference",
        parse_published_timestamp(col("published_at")).alias("time"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A recipient's earliest rows are among the earliest per postcode, so filter first to limit the join fan-out.
        new_df = (
            _get_earliest_rows(batch_df, ["postcode", "theme"], rules.quota)
            .join(links_df, "postcode")
            .drop("postcode")
        )
        merged_df = (
            status_table.read()
            .select(*CHAPTER_KEYS, inline("earliest"))
            .unionByName(new_df)
        )
        chapters_df = (
            _get_earliest_rows(merged_df, CHAPTER_KEYS, rules.quota)
            .groupBy(*CHAPTER_KEYS)
            .agg(
                (rules.quota - count("*")).alias("n_missing"),
                when(count("*") == rules.quota, F.max("time")).alias("reached_at"),
                collect_list(struct("time", "reference")).alias("earliest"),
            )
        )
        status_table.replace(chapters_df, batch_id)

    run_available_now(
        database,
        quota_status=build_batch_writer(timestamped_df.dropna(), process_batch),
    )
    return status_table.read().drop("earliest")
