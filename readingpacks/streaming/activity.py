"""Streaming participation metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
)

from readingpacks.functions.codes import has_theme, extract_theme
from readingpacks.functions.dates import parse_published_timestamp, truncate_to_period
from readingpacks.operators.counting import explode_mentions, count_new_members
from readingpacks.operators.geography import DISTRICT_KEYS
from readingpacks.operators.participation import RANKED_MEMBERS, theme_bit, with_ranks
from readingpacks.scale.joins import MeasuredFrame, Salting, checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.streaming.runner import (
    run_available_now,
    build_batch_writer,
    flag_first_seen,
)

SESSION_GAP_MINUTES = 30

_MEMBER_KEYS = ["kind", "member"]
_HOUR_KEYS = ["hour_start", "theme"]
_PERIOD_KEYS = ["author_id", "period"]


def stream_district_ranks(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact counts and ranks per district in ``live_ranks``.

    The streaming state tracks the postcodes of each author and id, so it does not grow with the number of districts
    that share a city. A batch adds a member only to districts that match its new postcodes and none of its old ones.
    """
    catalog = Catalog(spark, data_dir)
    database = Database(spark, output_dir)
    ranks_table = database.table("live_ranks")
    district_links = catalog.registers().district_links
    # Key each mention twice: by postcode to detect new ones, and by null to collect all of the member's postcodes.
    keyed_mentions = (
        explode_mentions(catalog.stream("contributions"), RANKED_MEMBERS)
        .join(district_links, "postcode", "left_semi")
        .withColumn("filed_under", explode(array("postcode", lit(None))))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        member_postcodes = (
            batch_df.withColumn("postcode", explode("postcodes"))
            .groupBy(*_MEMBER_KEYS, "postcode")
            .agg(bool_or("is_new").alias("is_new"))
        )
        increment_columns = (
            col(f"new_{kind}").alias(f"n_{kind}") for kind in RANKED_MEMBERS
        )
        increments = count_new_members(
            member_postcodes, district_links, DISTRICT_KEYS, RANKED_MEMBERS
        ).select(*DISTRICT_KEYS, *increment_columns)
        totals = (
            increments.union(ranks_table.read().select(*increments.columns))
            .groupBy(*DISTRICT_KEYS)
            .sum()
            .toDF(*increments.columns)
        )
        ranks_table.replace(with_ranks(totals), batch_id)

    changes = flag_first_seen(
        keyed_mentions,
        [*_MEMBER_KEYS, "filed_under"],
        collect_set("postcode").alias("postcodes"),
    )
    run_available_now(database, live_ranks=build_batch_writer(changes, write_batch))
    return ranks_table.read()


def _merge_hourly_counts(changes: DataFrame) -> DataFrame:
    """Take the max of ``n_rows`` (a running total) and sum ``n_references`` (a batch increment) per hour and theme."""
    return changes.groupBy(*_HOUR_KEYS).agg(
        F.max("n_rows").alias("n_rows"), F.sum("n_references").alias("n_references")
    )


def stream_hourly_submissions(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Count rows and distinct contributions per hour and theme in ``hourly_submissions``.

    Late rows update their event-time hour. Rows without a valid timestamp are written to ``undated_submissions``.
    """
    database = Database(spark, output_dir)
    hourly_table = database.table("hourly_submissions", _merge_hourly_counts)
    undated_table = database.table("undated_submissions")
    reference = col("reference")
    timestamped_df = (
        Catalog(spark, data_dir)
        .stream("contributions")
        .withColumn("time", parse_published_timestamp(col("published_at")))
    )
    # Count each row under its reference and again under a null key, which holds the running total for the hour.
    keyed_df = timestamped_df.filter(isnotnull("time") & has_theme(reference)).select(
        truncate_to_period(col("time"), 60).alias("hour_start"),
        extract_theme(reference).alias("theme"),
        explode(array(reference, lit(None))).alias("reference"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new_reference = col("is_new") & reference.isNotNull()
        hourly_table.upsert(
            batch_df.withColumn("n_references", is_new_reference.cast("long")), batch_id
        )

    run_available_now(
        database,
        hourly_submissions=build_batch_writer(
            flag_first_seen(keyed_df, keyed_df.columns, count("*").alias("n_rows")),
            write_batch,
        ),
        undated_submissions=build_batch_writer(
            timestamped_df.filter(isnull("time")).select(
                "load_no", "reference", "published_at"
            ),
            undated_table.append,
        ),
    )
    return hourly_table.read()


def _session_gap() -> Column:
    return make_dt_interval(mins=lit(SESSION_GAP_MINUTES))


def _merge_visits(visits: DataFrame) -> DataFrame:
    """Return the first and last timestamp per author, contribution and fixed time period."""
    return visits.groupBy("day", *_PERIOD_KEYS, "reference").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )


def sessionize(visits: MeasuredFrame) -> DataFrame:
    """Group each author's visits into sessions and return those containing a visit flagged ``is_new``.

    A period is no longer than the session gap, so it never spans two sessions. Only the periods need to be sorted,
    and their number is bounded by the date range regardless of how many rows an author has.
    """
    author_window = Window.partitionBy("author_id").orderBy("period")
    idle_time = col("opening") - lag("closing").over(author_window)
    starts_session = idle_time > _session_gap()
    periods = (
        visits.rows.groupBy(*_PERIOD_KEYS)
        .agg(F.min("first_time").alias("opening"), F.max("last_time").alias("closing"))
        .withColumn("starts_session", starts_session)
        .select(
            *_PERIOD_KEYS,
            count_if("starts_session").over(author_window).alias("session_no"),
        )
    )
    return (
        Salting(visits.rows, _PERIOD_KEYS, at_most=visits.n_rows)
        .join(visits.rows, periods, spread_by="reference")
        .groupBy("author_id", "session_no")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            count_distinct("reference").alias("n_references"),
            bit_count(bit_or(theme_bit(col("reference")))).alias("n_themes"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("session_no", "is_new")
    )


def _drop_superseded_sessions(versions: DataFrame) -> DataFrame:
    """Drop session versions covered by another. Sessions only grow, so these are exactly the outdated versions."""
    author_window = Window.partitionBy("author_id").orderBy(
        "session_start", desc("session_end"), desc("n_references")
    )
    max_previous_end = F.max("session_end").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = versions.withColumn(
        "is_outdated", coalesce(max_previous_end >= col("session_end"), lit(False))
    )
    return flagged_df.filter(~col("is_outdated")).drop("is_outdated")


def _get_days_within_gap(
    intervals: DataFrame, start_col: str, end_col: str
) -> set[int]:
    """Collect the epoch days within one session gap of any interval. The result size is bounded by the date range."""
    first_day, last_day = (
        unix_date(bound.cast("date"))
        for bound in (col(start_col) - _session_gap(), col(end_col) + _session_gap())
    )
    return {
        day
        for (day,) in intervals.select(explode(sequence(first_day, last_day)))
        .distinct()
        .collect()
    }


def _get_changed_sessions(new_visits: MeasuredFrame, history: DataFrame) -> DataFrame:
    """Return the sessions containing ``new_visits``, reading more days only while a session could extend into them."""
    authors = checkpoint_and_measure(new_visits.rows.select("author_id").distinct())
    days = _get_days_within_gap(new_visits.rows, "first_time", "last_time")
    while True:
        pruned_history = history.filter(
            f"day IN ({', '.join(f'date_from_unix_date({day})' for day in days)})"
        )
        existing_visits = authors.prefilter(pruned_history, "author_id").withColumn(
            "is_new", lit(False)
        )
        changed_sessions = checkpoint(
            sessionize(
                checkpoint_and_measure(
                    existing_visits.unionByName(
                        new_visits.rows.withColumn("is_new", lit(True))
                    )
                )
            )
        )
        if (
            required_days := _get_days_within_gap(
                changed_sessions, "session_start", "session_end"
            )
        ) <= days:
            return changed_sessions
        days |= required_days


def stream_author_sessions(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each author's submissions into ``author_sessions``.

    A late row can merge two old sessions, which session windows cannot do without retaining and re-emitting all
    state. Instead, a compact history is stored in ``author_visits``, sorted by day and compacted periodically. Each
    batch reads only the affected days and rewrites only the sessions it changes.
    """
    database = Database(spark, output_dir)
    visits_table = database.table("author_visits")
    sessions_table = database.table("author_sessions", _drop_superseded_sessions)

    def write_batch(visits: DataFrame, batch_id: int) -> None:
        new_visits = checkpoint_and_measure(_merge_visits(visits))
        history = visits_table.read()
        if new_visits.n_rows:
            database.table("author_visits", _merge_visits).upsert(
                new_visits.rows, batch_id
            )
            sessions_table.upsert(_get_changed_sessions(new_visits, history), batch_id)

    timestamped_df = (
        Catalog(spark, data_dir)
        .stream("contributions")
        .withColumn("time", parse_published_timestamp(col("published_at")))
    )
    event_time = col("time")
    time_buckets = {
        "day": event_time.cast("date"),
        "period": truncate_to_period(event_time, SESSION_GAP_MINUTES),
    }
    visits = timestamped_df.dropna(subset=["author_id", "time"]).select(
        "author_id", "reference", "time"
    )
    visits = visits.withColumns(
        time_buckets | {"first_time": event_time, "last_time": event_time}
    )
    run_available_now(database, author_sessions=build_batch_writer(visits, write_batch))
    return sessions_table.read()
