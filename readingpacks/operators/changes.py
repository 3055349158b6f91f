"""Change detection: assess how a new data delivery would affect previously recorded draws."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from readingpacks.functions.dates import extract_date_string
from readingpacks.operators.corpus import current_with_theme
from readingpacks.operators.geography import Registers
from readingpacks.operators.ledger import get_holdings, get_target_holdings
from readingpacks.operators.merging import EXPORT_ORDER
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint
from readingpacks.scale.ranking import first_per_group


def _compare_key_presence(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    combined = before.select(*keys, lit(False).alias("is_new")).union(
        after.select(*keys, lit(True))
    )
    return combined.groupBy(*keys).agg(
        bool_or(~col("is_new")).alias("before"), bool_or("is_new").alias("after")
    )


def diff_registers(
    contributions: DataFrame, ledger: DataFrame, old: Registers, new: Registers
) -> DataFrame:
    """Return recipients who ``joined``, ``left`` or had their postcodes ``redrawn`` between two register versions.

    Each row counts the postcodes and contributions gained and lost, and the contributions already assigned to the
    recipient that are no longer local.
    """
    in_old, in_new = col("before"), col("after")
    recipients = checkpoint_and_measure(
        _compare_key_presence(old.recipients, new.recipients, "target_id")
    )
    changed_links = checkpoint_and_measure(
        _compare_key_presence(old.paths(), new.paths(), "target_id", "postcode").filter(
            in_old != in_new
        )
    )
    affected = checkpoint(
        current_with_theme(contributions, "postcode").join(
            changed_links.for_join(), "postcode", "left_semi"
        )
    )

    change_counts = (
        changed_links.rows.join(
            affected.groupBy("postcode").count(), "postcode", "left"
        )
        .groupBy("target_id")
        .agg(
            count_if(in_new).alias("postcodes_gained"),
            count_if(in_old).alias("postcodes_lost"),
            F.sum(when(in_new, col("count"))).alias("contributions_gained"),
            F.sum(when(in_old, col("count"))).alias("contributions_lost"),
        )
    )
    no_longer_local_counts = (
        get_target_holdings(recipients, ledger, affected)
        .join(
            changed_links.for_join(changed_links.rows.filter(in_old)),
            ["target_id", "postcode"],
        )
        .groupBy("target_id")
        .agg(count("*").alias("held_no_longer_local"))
    )
    change_type = (
        when(~in_old, "joined")
        .when(~in_new, "left")
        .when(isnotnull("postcodes_gained"), "redrawn")
    )
    metric_columns = [*change_counts.columns[1:], "held_no_longer_local"]
    return (
        recipients.rows.join(change_counts, "target_id", "left")
        .join(no_longer_local_counts, "target_id", "left")
        .select("target_id", change_type.alias("change"), *metric_columns)
        .dropna(subset=["change"])
        .fillna(0)
    )


def find_outdated_selections(
    contributions: DataFrame, exported: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return targets with an assigned contribution whose latest export changes a field displayed in the pack.

    ``n_edited`` counts these contributions, and ``n_moved`` counts the subset whose postcode changed.
    Versions are compared by SHA-256 digest to avoid shuffling text.
    """
    displayed_fields = struct(
        "title",
        "postcode",
        extract_date_string(col("published_at")),
        "responses.question",
        "responses.answer",
    )
    digest = unhex(sha2(to_json(displayed_fields), 256))
    versions = exported.dropna(subset=["reference"]).select(
        "reference",
        *EXPORT_ORDER,
        col("postcode").alias("new_postcode"),
        digest.alias("new_digest"),
    )
    latest_exports = checkpoint_and_measure(
        first_per_group(
            versions, ["reference"], [desc(name) for name in EXPORT_ORDER]
        ).drop(*EXPORT_ORDER)
    )
    stored = current_with_theme(
        latest_exports.prefilter(contributions, "reference"),
        "postcode",
        digest.alias("digest"),
    )
    edited = stored.join(latest_exports.for_join(), "reference").filter(
        col("digest") != col("new_digest")
    )
    postcode_changed = ~col("postcode").eqNullSafe(col("new_postcode"))
    return (
        get_holdings(ledger, edited)
        .groupBy("target_id")
        .agg(count("*").alias("n_edited"), count_if(postcode_changed).alias("n_moved"))
    )


def version_digest() -> Column:
    """Return a 128-bit hash of a form's title, publication time, postcode and responses, for change detection."""
    response_arrays = (
        coalesce(f"responses.{name}", array()).alias(name)
        for name in ("question_id", "question", "answer")
    )
    version_json = to_json(
        struct("title", "published_at", "postcode", *response_arrays)
    )
    return unhex(substring(sha2(version_json, 256), 1, 32)).alias("digest")
