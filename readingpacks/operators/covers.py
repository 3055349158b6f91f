"""District summaries for each representative's pack."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    sort_array,
    when,
)

from readingpacks.functions.names import format_count, honorific, ordinal
from readingpacks.operators.counting import (
    build_cohorts,
    count_distinct_members,
    explode_mentions,
)
from readingpacks.operators.geography import DISTRICT_KEYS, Registers, mailing_list
from readingpacks.operators.participation import with_ranks
from readingpacks.scale.joins import checkpoint_and_measure


def recipient_covers(
    contributions: DataFrame,
    meeting_docs: DataFrame,
    registers: Registers,
    ranks: DataFrame | None = None,
    author_counts: DataFrame | None = None,
) -> DataFrame:
    """Build each recipient's cover data: name, honorific, local author count, district ranks and local meeting counts.

    ``ranks`` optionally supplies precomputed ranks for these contributions, and ``author_counts`` each recipient's
    precomputed ``n_authors`` and ``n_joined_rows``. If both are provided, the contributions are not read.
    """
    if has_precomputed_stats := ranks is not None and author_counts is not None:
        contributions = contributions.limit(0)
    seat_links = registers.seat_links()
    links = seat_links.for_join()
    meeting_key = concat("meeting_date", "postcode", "town")
    mentions = explode_mentions(contributions, {"authors": "author_id"}).union(
        explode_mentions(meeting_docs, {"meetings": meeting_key})
    )
    cohorts = checkpoint_and_measure(build_cohorts(mentions, links)).at_once()
    if ranks is None:
        ranks = with_ranks(
            count_distinct_members(
                cohorts.filter(col("kind") == "authors"),
                links,
                DISTRICT_KEYS,
                ["authors"],
            )
        )
    path_counts = (
        seat_links.at_once()
        .groupBy("target_id", "postcode")
        .agg(F.sum("n_paths").alias("n_paths"))
    )
    row_counts = (
        mentions.groupBy("postcode")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("authors", "meetings")
            )
        )
        .join(seat_links.for_join(path_counts), "postcode")
        .groupBy("target_id")
        .agg(
            F.sum(col("authors") * col("n_paths")).alias("n_joined_rows"),
            F.sum("meetings").alias("n_reports"),
        )
    )
    member_counts = count_distinct_members(
        cohorts, links, ["target_id"], ["authors", "meetings"]
    )
    recipient_stats = (
        mailing_list(registers.recipients)
        .join(
            seat_links.for_join(
                ranks.select(*DISTRICT_KEYS, "rank_national", "rank_dept")
            ),
            DISTRICT_KEYS,
            "left",
        )
        .join(seat_links.for_join(member_counts), "target_id", "left")
        .join(seat_links.for_join(row_counts), "target_id", "left")
        .fillna(0, ["n_authors", "n_joined_rows", "n_reports", "n_meetings"])
    )
    if has_precomputed_stats:
        recipient_stats = recipient_stats.drop("n_authors", "n_joined_rows").join(
            author_counts, "target_id"
        )
    has_authors = col("n_authors") > 0
    meeting_label = concat_ws(
        " concernant ",
        format_count(col("n_reports"), "document"),
        format_count(col("n_meetings"), "réunion"),
    )
    return recipient_stats.select(
        "target_id",
        "first_name",
        "last_name",
        honorific(col("sex")).alias("honorific"),
        "n_authors",
        "n_joined_rows",
        "rank_national",
        "rank_dept",
        when(has_authors, ordinal(col("rank_national"))).alias("national_label"),
        when(has_authors, ordinal(col("rank_dept"))).alias("dept_label"),
        "n_reports",
        "n_meetings",
        when(col("n_reports") > 0, meeting_label).alias("meeting_label"),
    )


def recipient_meetings(meeting_docs: DataFrame, registers: Registers) -> DataFrame:
    """Return the meetings held in each recipient's postcodes, with their report URLs."""
    meeting_keys = ["postcode", "town", "meeting_date"]
    # Pre-aggregate duplicate rows so that each meeting's collected list holds only distinct URLs.
    meetings = (
        meeting_docs.dropna(subset=meeting_keys)
        .groupBy(*meeting_keys, "url")
        .count()
        .groupBy(*meeting_keys)
        .agg(
            F.sum("count").alias("n_reports"),
            sort_array(collect_list("url")).alias("urls"),
        )
    )
    return meetings.join(registers.recipient_links, "postcode").select(
        "target_id", *meetings.columns
    )
