"""Jobs that withdraw, reinstate and permanently erase contributions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from readingpacks.operators import geography, ledger, standing
from readingpacks.operators.corpus import (
    get_eligible_contributions,
    themed_references,
    with_size,
)
from readingpacks.operators.draw import CHAPTER_KEYS
from readingpacks.operators.verification import ARCHIVE_LAYOUT, parse_pack_files
from readingpacks.plans.pack_run import PackRun
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.concurrency import run_concurrently
from readingpacks.scale.joins import MeasuredFrame, checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint
from readingpacks.scale.ranking import top_n_per_group
from readingpacks.sources.catalog import Catalog, Database, Folders

_log = logging.getLogger(__name__)

# Maps each table that contributions are erased from to the report column that counts its deleted rows.
ERASURE_COUNT_COLUMNS = {
    "contributions": "n_versions",
    "annotations": "n_annotations",
    "pack_files": "n_files",
}


def _draw_replacements(
    run: PackRun, updates: MeasuredFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the removals caused by newly withdrawn references, and the replacement ledger entries."""
    registers = run.catalog.registers()
    entries = run.own_ledger()
    withdrawn = updates.rows.filter("is_lost").select(
        "reference", "is_lost", col("first_request").alias("withdrawn_at")
    )
    references = themed_references(run.versions).join(
        updates.for_join(withdrawn), "reference", "left"
    )
    holdings, draw = run_concurrently(
        entries.sparkSession,
        lambda: checkpoint(
            ledger.get_holdings(entries, references.fillna({"is_lost": False}))
        ),
        lambda: run.start_draw(
            updates.rows.drop("is_lost", "is_restored", "first_request")
        ),
    )
    is_lost = col("is_lost")
    counts = holdings.groupBy(*CHAPTER_KEYS).agg(
        count_if(is_lost).alias("n_lost"), count_if(~is_lost).alias("n_left")
    )
    affected_chapters = checkpoint(counts.filter(col("n_lost") > 0))
    counts_by_theme = map_from_entries(collect_list(struct("theme", "n_lost")))
    demand = affected_chapters.groupBy("target_id").agg(counts_by_theme.alias("n_due"))
    recipient_draw, area_draw = run_concurrently(
        entries.sparkSession,
        lambda: draw.for_recipients(
            checkpoint_and_measure(
                run.recipient_queue(registers).join(demand, "target_id")
            ),
            registers,
        ),
        lambda: draw.for_areas(
            checkpoint_and_measure(
                geography.areas(registers.postal_communes).join(demand, "target_id")
            )
        ),
    )

    removed_entries = holdings.filter(is_lost).select(
        *CHAPTER_KEYS, "reference", "entry_no", "withdrawn_at"
    )
    replacements = (
        recipient_draw.picks()
        .union(area_draw.picks())
        .withColumnRenamed("reference", "replacement")
    )
    replaced = top_n_per_group(
        removed_entries, CHAPTER_KEYS, ["entry_no"], run.rules.quota, "slot"
    ).join(replacements, [*CHAPTER_KEYS, "slot"])
    removals = removed_entries.join(affected_chapters, CHAPTER_KEYS).join(
        replaced.select("entry_no", "replacement", "tier"), "entry_no", "left"
    )
    removals = removals.withColumn("is_local", col("tier").eqNullSafe(1)).drop(
        "entry_no", "n_lost"
    )
    return removals, run.new_entries(draw, recipient_draw, area_draw)


def apply_withdrawal_changes(
    run: PackRun, requests: DataFrame, notices: DataFrame | None = None
) -> None:
    """Apply withdrawal ``requests`` and reinstatement ``notices`` to the run's ledger, in at most one write.

    Newly withdrawn contributions are removed from their readers' packs and replaced. Reinstated ones become unassigned.
    """
    run.own_ledger()
    ledger_table = run.database.ledger
    was_withdrawn = col("was_withdrawn")
    is_withdrawn = standing.is_withdrawn()
    incoming = standing.merged(
        standing.status_from_withdrawals(requests),
        None if notices is None else standing.status_from_reinstatements(notices),
    )
    change_flags = {
        "is_lost": is_withdrawn & ~was_withdrawn,
        "is_restored": was_withdrawn & ~is_withdrawn,
    }
    first_requests = requests.groupBy("reference").agg(
        F.min("withdrawn_at").alias("first_request")
    )
    changes = (
        standing.get_status_changes(ledger_table.standing(), incoming)
        .withColumns(change_flags)
        .drop("was_withdrawn")
    )
    updates = checkpoint_and_measure(
        changes.join(first_requests, "reference", "left"),
        **{name: bool_or(name) for name in change_flags},
    )
    if not updates.n_rows:
        return
    statuses, reinstated = updates.rows, None
    if updates.figures["is_restored"]:
        statuses = statuses.withColumn(
            "last_removed",
            when(col("is_restored"), ledger_table.last_entry()).cast("long"),
        )
        reinstated = statuses.filter("is_restored").select("reference")
    removals, replacements = (
        _draw_replacements(run, updates) if updates.figures["is_lost"] else (None, None)
    )
    ledger_table.amend(
        statuses.select(*incoming.columns), reinstated, removals, replacements
    )


def withdraw_contributions(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Remove the contributions listed in ``withdrawals`` from all readers' packs, and draw replacements.

    Both changes are committed in a single write to the ``ledger`` table. Withdrawn contributions are excluded from
    later draws, and a pack that contains one is treated as incomplete, so the next pack run rewrites it. A chapter's
    removed entries are replaced, up to the quota, if its target is a recipient or an area. A request superseded by a
    recorded reinstatement is a no-op. Returns all removals recorded in this ledger.
    """
    run = PackRun(spark, data_dir, output_dir, rules)
    apply_withdrawal_changes(run, run.catalog["withdrawals"])
    return run.database.ledger.removals()


def reinstate_contributions(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Revert the erroneous withdrawals listed in ``reinstatements``, so those contributions can be drawn again.

    Pending requests in ``withdrawals`` are applied first. A notice takes effect only if it is later than every request.
    Previous assignments are not restored: former readers keep their replacements, their superseded documents remain
    superseded, and the contribution is unassigned until a draw selects it. Returns the ``outcome`` for each listed
    reference.
    """
    run = PackRun(spark, data_dir, output_dir, rules)
    ledger_table = run.database.ledger
    requests = run.catalog.or_empty("withdrawals")
    notices = run.catalog["reinstatements"]
    apply_withdrawal_changes(run, requests)
    apply_withdrawal_changes(run, requests, notices)

    notice_refs = checkpoint_and_measure(
        notices.select("reference").dropna().distinct()
    )
    eligible = get_eligible_contributions(
        notice_refs.prefilter(run.versions, "reference"), rules=rules
    )
    reader_counts = (
        ledger_table.removals()
        .groupBy("reference")
        .agg(count_distinct("target_id").alias("n_readers"))
    )
    outcome = when(standing.is_withdrawn(), "still_withdrawn").when(
        col("is_requested"), "reinstated"
    )
    statuses = standing.merged(
        ledger_table.standing(), standing.status_from_reinstatements(notices)
    )
    return (
        statuses.join(notice_refs.for_join(), "reference", "left_semi")
        .join(reader_counts, "reference", "left")
        .join(eligible, "reference", "left")
        .select(
            "reference",
            "withdrawn_at",
            "reinstated_at",
            outcome.otherwise("not_withdrawn").alias("outcome"),
            coalesce("n_readers", lit(0)).alias("n_former_readers"),
            (isnotnull("theme") & ~standing.is_withdrawn()).alias("can_be_drawn"),
        )
    )


def _record_erasures(
    database: Database, erased_refs: DataFrame, matches: dict[str, DataFrame]
) -> set[str]:
    """Append each reference's match count per table to ``erasures``, and return the tables that have ``matches``.

    Counts are keyed by the source table's version, so retrying an interrupted run cannot double count.
    """
    counts = erased_refs.selectExpr(
        "reference", "'' AS table_name", "'' AS version", "0L AS n_rows"
    )
    for name, references in matches.items():
        versions = [
            version.path.rpartition("/")[2]
            for version in database.table(name).versions.current()
        ]
        counts = counts.union(
            references.groupBy(
                "reference", lit(name), lit(max(versions, default=""))
            ).count()
        )
    counts = checkpoint_and_measure(counts, tables=collect_set("table_name"))
    erasures_table = database.table("erasures")
    if (
        new_counts := checkpoint_and_measure(
            counts.rows.subtract(erasures_table.read())
        )
    ).n_rows:
        erasures_table.append(new_counts.rows)
    return set(counts.figures["tables"] or ())


def erase_withdrawn_contributions(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Purge withdrawn contributions from the corpus, the annotations and the archived documents.

    Unless a reference was reinstated, all its versions and tags are removed, along with every file that contains it.
    The ``erasures`` table logs what was removed, without the text, and prevents later merges from reintroducing it.
    Returns the totals per reference from that log. Unreadable files are kept and listed in ``unchecked_files``.

    Inputs are never modified. A table missing from the output is copied there without the erased rows, and an existing
    one is replaced. Because no job deletes the output of an earlier run, a replaced table's old folders are listed in
    ``erasure_leftovers``. The erasure is complete only once you have deleted them.
    """
    database = Database(spark, output_dir)
    catalog = Catalog(spark, Catalog(spark, data_dir).after(database))
    incoming = standing.status_from_withdrawals(
        catalog["withdrawals"]
    ), standing.status_from_reinstatements(catalog.or_empty("reinstatements"))
    erased_refs, files = run_concurrently(
        spark,
        lambda: checkpoint_and_measure(
            standing.withdrawn(standing.merged(catalog.standing(), *incoming))
        ),
        lambda: checkpoint(
            parse_pack_files(catalog.spread("pack_files"), ARCHIVE_LAYOUT)
        ),
    )
    sources = {
        "contributions": catalog.all_versions(),
        "annotations": catalog["annotations"],
        "pack_files": files.select(
            "file_no", explode(array_distinct("shown")).alias("reference")
        ),
    }
    matches = {
        name: df.join(erased_refs.for_join(), "reference", "left_semi")
        for name, df in sources.items()
    }
    affected_tables = _record_erasures(database, erased_refs.rows, matches)

    affected_files = checkpoint_and_measure(
        matches["pack_files"].select("file_no").distinct()
    )
    remaining = {
        "contributions": with_size(
            erased_refs.exclude(catalog.with_origins("contributions"), "reference")
        ),
        "annotations": erased_refs.exclude(catalog["annotations"], "reference"),
        "pack_files": affected_files.exclude(catalog["pack_files"], "file_no"),
    }

    def write_table(name: str) -> None:
        if name in affected_tables or not database.table(name).exists():
            database.table(name).replace(remaining[name])

    run_concurrently(
        spark, *(lambda name=name: write_table(name) for name in ERASURE_COUNT_COLUMNS)
    )
    database.table("unchecked_files").replace_if_different(
        files.filter(isnull("shown"))
    )
    obsolete_folders = [
        folder
        for name in ERASURE_COUNT_COLUMNS
        for folder in database.table(name).versions.obsolete()
    ]
    obsolete_df = spark.tvf.explode(lit(obsolete_folders).cast("array<string>")).toDF(
        "folder"
    )
    database.table("erasure_leftovers").replace_if_different(obsolete_df)
    if obsolete_folders:
        _log.warning(
            "erased text may remain in these replaced folders until you remove them: %s",
            ", ".join(obsolete_folders),
        )

    counts = (
        F.sum(col("n_rows") * (col("table_name") == name).cast("int"))
        for name in ERASURE_COUNT_COLUMNS
    )
    totals = database.table("erasures").read().groupBy("reference").agg(*counts)
    return totals.toDF("reference", *ERASURE_COUNT_COLUMNS.values())
