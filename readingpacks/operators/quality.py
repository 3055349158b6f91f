"""Data quality checks on stored contributions: duplicates, postcodes, authors and characters removed by cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    length,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from readingpacks.functions.codes import POSTCODE_LENGTH, is_valid_postcode
from readingpacks.functions.forms import FORM_FIELDS
from readingpacks.functions.text import (
    find_removed_characters,
    or_empty,
    replace_literals,
)
from readingpacks.operators.corpus import current
from readingpacks.operators.geography import Registers
from readingpacks.scale.joins import checkpoint_and_measure


def find_reloaded_contributions(contributions: DataFrame) -> DataFrame:
    """Find references loaded more than once and classify each as ``repeated``, ``edited`` or ``id_conflict``.

    Versions are compared by a SHA-256 digest, so their text is never shuffled.
    """
    content = struct(
        *FORM_FIELDS, "responses.question_id", "responses.question", "responses.answer"
    )
    duplicates = checkpoint_and_measure(
        contributions.groupBy("reference")
        .agg(
            count("*").alias("n_rows"),
            F.min("load_no").alias("first_load"),
            F.max("load_no").alias("last_load"),
        )
        .filter(col("n_rows") > 1)
    )
    version_counts = (
        duplicates.prefilter(contributions, "reference")
        .select(
            "reference",
            "contribution_id",
            "postcode",
            unhex(sha2(to_json(content), 256)),
        )
        .distinct()
        .join(duplicates.for_join(), "reference")
        .groupBy(*duplicates.rows.columns)
        .agg(
            count("*").alias("n_contents"),
            count_distinct("contribution_id").alias("n_ids"),
            count_distinct("postcode").alias("n_postcodes"),
        )
    )
    verdict = (
        when(col("n_ids") > 1, "id_conflict")
        .when(col("n_contents") > 1, "edited")
        .otherwise("repeated")
    )
    return version_counts.select(
        "reference",
        "n_rows",
        "n_contents",
        "n_ids",
        "n_postcodes",
        "first_load",
        "last_load",
        verdict.alias("verdict"),
    )


def postcode_report(contributions: DataFrame, registers: Registers) -> DataFrame:
    """Return each declared postcode's validation status and, if malformed, a suggested correction where possible."""
    postcode_counts = contributions.groupBy("postcode").agg(
        count("*").alias("n_rows"), count_distinct("author_id").alias("n_authors")
    )
    known_postcodes = registers.postal_communes.select("postcode").distinct()
    link_status = (
        known_postcodes.withColumn("is_linked", lit(False))
        .union(registers.paths().select("postcode", lit(True)))
        .groupBy("postcode")
        .agg(bool_or("is_linked").alias("is_linked"))
    )
    postcode = col("postcode")
    status = (
        when(or_empty(postcode) == "", "missing")
        .when(col("is_linked"), "linked")
        .when(~col("is_linked"), "unlinked")
        .when(is_valid_postcode(postcode), "unknown")
        .otherwise("malformed")
    )
    stripped = replace_literals(postcode, {" ": ""})
    normalised = when(
        length(stripped) == POSTCODE_LENGTH - 1, concat(lit("0"), stripped)
    ).otherwise(stripped)
    return (
        postcode_counts.join(link_status, "postcode", "left")
        .withColumn("status", status)
        .join(
            known_postcodes.toDF("suggestion"),
            (col("status") == "malformed") & (normalised == col("suggestion")),
            "left",
        )
        .select("postcode", "status", "suggestion", "n_rows", "n_authors")
    )


def reconcile_authors(
    exported_authors: DataFrame, contributions: DataFrame
) -> DataFrame:
    """Compare each author's postcodes between the CSV exports and the stored contributions."""
    postcode = nullif("postcode", lit("")).alias("postcode")
    author_postcodes = exported_authors.select(
        "author_id", postcode, lit(True).alias("is_csv")
    ).union(contributions.select("author_id", postcode, lit(False)))
    sources = ("csv", "stored")
    authors = (
        author_postcodes.filter(col("author_id").isNotNull())
        .groupBy("author_id", "postcode")
        .agg(bool_or("is_csv").alias("csv"), bool_or(~col("is_csv")).alias("stored"))
        .groupBy("author_id")
        .agg(
            *(bool_or(source).alias(f"in_{source}") for source in sources),
            *(
                sort_array(collect_list(when(col(source), col("postcode")))).alias(
                    f"{source}_postcodes"
                )
                for source in sources
            ),
        )
    )
    status = (
        when(~col("in_stored"), "csv_only")
        .when(~col("in_csv"), "stored_only")
        .when(col("csv_postcodes") == col("stored_postcodes"), "same")
        .otherwise("different")
    )
    return authors.select(
        "author_id", "csv_postcodes", "stored_postcodes", status.alias("status")
    )


def lost_character_counts(contributions: DataFrame) -> DataFrame:
    """Count occurrences and affected current contributions for each code point that text cleaning removes."""
    removed_chars = find_removed_characters(concat_ws("", "title", "responses.answer"))
    return (
        current(contributions, removed_chars.alias("lost"))
        .select("reference", explode("lost").alias("character"))
        .groupBy("reference", F.ascii("character").alias("code_point"))
        .count()
        .groupBy("code_point")
        .agg(F.sum("count").alias("n_occurrences"), count("*").alias("n_contributions"))
    )
