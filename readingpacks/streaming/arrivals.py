"""Streaming ingestion of contributions and their annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct

from readingpacks.functions.forms import response_count
from readingpacks.operators.annotations import ANSWER_KEYS
from readingpacks.operators.corpus import explode_nonblank_answers
from readingpacks.operators.merging import EXPORT_ORDER
from readingpacks.scale.joins import MeasuredFrame, Salting, checkpoint_and_measure
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.sources.exports import read_forms
from readingpacks.sources.quarantine import get_valid_records, get_rejected_records
from readingpacks.streaming.runner import run_available_now, build_batch_writer


def _get_latest_with_count(versions: DataFrame) -> DataFrame:
    fields = [name for name in versions.columns if name != "n_versions"]
    merged_df = versions.groupBy("reference").agg(
        max_by(struct(*fields), struct(*EXPORT_ORDER)).alias("newest"),
        F.sum("n_versions").alias("n_versions"),
    )
    return merged_df.select("newest.*", "n_versions")


def stream_ingest_exports(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming export records into ``live_contributions``, routing invalid ones to ``rejected_records``.

    The version from the latest export is kept, so a late-arriving record never overwrites a newer one.
    """
    database = Database(spark, output_dir)
    contributions_table = database.table("live_contributions", _get_latest_with_count)
    quarantine_table = database.table("rejected_records")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            contributions_table.upsert(
                get_valid_records(batch_df).withColumn("n_versions", lit(1)), batch_id
            )
            quarantine_table.append(get_rejected_records(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    forms_stream = read_forms(
        Catalog(spark, data_dir).stream("export_records"), need_reference=True
    )
    run_available_now(
        database, live_contributions=build_batch_writer(forms_stream, write_batch)
    )
    n_responses = response_count(col("responses")).alias("n_responses")
    return contributions_table.read().select(
        "reference",
        "record_no",
        "title",
        "published_at",
        "author_id",
        "postcode",
        n_responses,
        "n_versions",
    )


def _join_answer_tags(answers: DataFrame, tags: DataFrame) -> DataFrame:
    """Join each answer's keys to its tags, using salting to handle skew from repeatedly loaded forms."""
    keys_df = answers.select("load_no", "response_no", *ANSWER_KEYS)
    return Salting(keys_df, ANSWER_KEYS).join(
        keys_df, tags.select(*ANSWER_KEYS, "tag"), spread_by="load_no"
    )


def _get_distinct_references(df: DataFrame) -> MeasuredFrame:
    return checkpoint_and_measure(df.select("reference").distinct())


def stream_annotated_answers(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Join tags to their answers regardless of arrival order, and append the matches to ``annotated_answers``.

    Either side can be arbitrarily late, so both are stored as Parquet, in ``arrived_answers`` and ``arrived_tags``, and
    the stream is stateless. Each batch joins its new keys to the other side's keys, then fetches text for the matches.
    Both tables are sorted by reference, so a small batch reads only the files and pages that contain its references.
    """
    catalog = Catalog(spark, data_dir)
    database = Database(spark, output_dir)
    annotated_table, answers_table, tags_table = map(
        database.table, ("annotated_answers", "arrived_answers", "arrived_tags")
    )
    tag_keys = [*ANSWER_KEYS, "tag"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", lit(batch_id))
        is_new = col("batch_id") == batch_id
        answers_table.upsert(batch_df.filter(isnull("tag")), batch_id)
        incoming_tags = checkpoint_and_measure(
            batch_df.filter(isnotnull("tag")).select(*tag_keys, "batch_id").distinct()
        )
        tag_references = _get_distinct_references(incoming_tags.rows)
        tags_table.upsert(
            incoming_tags.rows.join(
                tag_references.fetch(tags_table.read(), "reference"),
                tag_keys,
                "left_anti",
            ),
            batch_id,
        )

        all_answers = answers_table.read()
        all_tags = tags_table.read()
        answer_references = _get_distinct_references(all_answers.filter(is_new))
        new_tag_matches = _join_answer_tags(
            tag_references.fetch(all_answers, "reference"), all_tags.filter(is_new)
        )
        existing_tag_matches = _join_answer_tags(
            all_answers.filter(is_new),
            answer_references.fetch(all_tags.filter(~is_new), "reference"),
        )
        matches = checkpoint_and_measure(
            new_tag_matches.unionByName(existing_tag_matches)
        )
        answer_texts = _get_distinct_references(matches.rows).fetch(
            all_answers, "reference"
        )
        annotated_table.upsert(
            answer_texts.join(
                matches.for_join(), ["load_no", "response_no", *ANSWER_KEYS]
            ),
            batch_id,
        )

    answers_stream = explode_nonblank_answers(
        catalog.stream("contributions").select(
            "load_no", "reference", "postcode", "responses"
        )
    )
    annotations_stream = catalog.stream("annotations").select(*tag_keys).dropna()
    combined_stream = answers_stream.drop("question", "kind").unionByName(
        annotations_stream, allowMissingColumns=True
    )
    run_available_now(
        database,
        annotated_answers=build_batch_writer(combined_stream, write_batch, "append"),
    )
    return annotated_table.read()
