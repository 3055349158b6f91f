"""Maintenance jobs for drawn packs: indexing, verification, and applying edits and withdrawals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from readingpacks.functions.forms import reading_minutes, to_reading_hours
from readingpacks.operators import ledger, standing
from readingpacks.operators.changes import version_digest
from readingpacks.operators.corpus import current_with_theme, word_count
from readingpacks.operators.verification import (
    ARCHIVE_LAYOUT,
    Layout,
    parse_pack_files,
    verify_pack_files,
)
from readingpacks.plans import ingest, packs, withdrawals
from readingpacks.plans.pack_run import PackRun, pack_status
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.joins import Salting, broadcast_if_small, checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.sources.shelf import PackStore
from readingpacks.templates import DEFAULT_TEMPLATE, PackTemplate


def export_pack_index(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Write any recorded packs that are missing, and export ``pack_index``, linking each map point or key to its file.

    ``location`` is relative to the output directory. It is null if the pack is ``off_quota`` or ``not_drawn``.
    """
    run = PackRun(spark, data_dir, output_dir, rules, template)
    assembled = packs.assemble_packs(
        spark, data_dir, run.database.location.path, rules, template
    )
    point_counts = (
        run.catalog.registers()
        .map_layer()
        .groupBy(col("url").alias("target_id"))
        .count()
    )
    is_finished = col("status").eqNullSafe("complete")
    targets = point_counts.join(assembled, "target_id", "full").filter(
        is_finished | isnotnull("count")
    )
    index = targets.join(
        run.shelf.served(run.shelf.files().drop("content")), "target_id", "left"
    ).select(
        col("target_id").alias("url"),
        coalesce("count", lit(0)).alias("n_points"),
        when(is_finished, "finished")
        .otherwise(coalesce("status", lit("not_drawn")))
        .alias("status"),
        *(
            when(is_finished, col(name)).alias(name)
            for name in ("reading_hours", "location")
        ),
    )
    return run.database.store_and_export("pack_index", index)


def verify_written_packs(
    spark: SparkSession,
    data_dir: Folders,
    packs_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Parse written documents and report any that are missing, corrupt or inconsistent with the ledger. Read-only.

    Checks the archived documents in ``pack_files`` by default. If ``packs_dir`` is given, checks its finished packs,
    written with ``template``, against that directory's ledger instead; ``file_no`` is then the instalment number.
    """
    run = PackRun(spark, data_dir, packs_dir, rules, template)
    if packs_dir is None:
        files = parse_pack_files(run.catalog.spread("pack_files"), ARCHIVE_LAYOUT)
    else:
        files = run.shelf.served(
            parse_pack_files(run.shelf.files(), Layout.of(template))
        )
    contents, sizes = run.recorded()
    expected = checkpoint(ledger.with_contents(sizes, contents))
    return verify_pack_files(
        checkpoint(files.withColumnRenamed("instalment", "file_no")), expected
    )


def reissue_outdated_packs(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Merge the exports into the stored corpus, and rewrite the finished packs that contain ``edited`` contributions.

    Recorded packs that are missing are written first, from the pre-merge corpus. Each pack stores a digest of every
    version it contains, so change detection needs no text comparison. A pack keeps the same contributions, and its
    old document stays in place until the new one is fully written.
    """
    output_path = Database(spark, output_dir).location.path
    packs.resume_packs(spark, data_dir, output_path, rules, template)
    ingest.merge_contribution_exports(spark, data_dir, output_path)
    run = PackRun(spark, data_dir, output_path, rules, template)

    exploded = run.finished_before.select(
        "target_id", posexplode("contents").alias("place", "version")
    )
    published = checkpoint_and_measure(
        exploded.select(
            "target_id",
            "place",
            "version.reference",
            col("version.digest").alias("printed"),
        )
    )
    candidate_versions = checkpoint_and_measure(
        published.rows.select("reference").distinct()
    ).prefilter(run.versions, "reference")
    latest_versions = current_with_theme(
        candidate_versions, version_digest(), word_count()
    )
    salting = Salting(
        published.rows, ["reference"], at_most=published.n_rows // rules.pack_size
    )
    contents = checkpoint(
        salting.join(published.rows, latest_versions, spread_by="target_id")
    )

    edits = collect_list(
        when(col("digest") != col("printed"), struct("place", "reference"))
    )
    minutes = F.sum(reading_minutes(col("weighted_words")))
    edits_by_target = contents.groupBy("target_id").agg(
        sort_array(edits)["reference"].alias("edited"),
        minutes.alias("reading_minutes"),
        to_reading_hours(minutes),
    )
    is_outdated = size("edited") > 0
    report = checkpoint_and_measure(edits_by_target, any_outdated=bool_or(is_outdated))
    if report.figures["any_outdated"]:
        run.write(report.rows.filter(is_outdated), contents, run.all_cover_text)
    previous_minutes = run.finished_before.select(
        "target_id", col("reading_minutes").alias("minutes_before")
    )
    outcome = when(is_outdated, "reissued").otherwise("kept").alias("outcome")
    return report.rows.join(previous_minutes, "target_id").select(
        "target_id",
        outcome,
        "edited",
        "minutes_before",
        "reading_minutes",
        "reading_hours",
    )


def _rewrite_changed_packs(run: PackRun, contents: DataFrame, sizes: DataFrame) -> None:
    """Retire the packs of incomplete targets, and write those of complete targets that are missing or outdated."""
    complete_targets = sizes.filter("pack_ready").select("target_id")
    run.shelf.retire(
        run.finished_before.join(complete_targets, "target_id", "left_anti")
    )
    entry = struct("theme", "place", struct("reference", "digest").alias("version"))
    expected = contents.join(complete_targets, "target_id").groupBy("target_id")
    expected = expected.agg(
        sort_array(collect_list(entry))["version"].alias("contents")
    )
    run.write(
        expected.join(run.finished_before, ["target_id", "contents"], "left_anti"),
        contents,
        run.all_cover_text,
    )


def update_published_packs(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Apply new exports, withdrawals and reinstatements to all written packs in one run.

    The exports are merged into the stored corpus, the ledger is updated with replacements drawn from that corpus, and
    each changed or newly complete pack is written once. If a target is no longer complete, its pack is retired.
    Every step works from persisted state, so the job is idempotent and an interrupted run can simply be restarted.

    Returns per-target counts of all removals and replacements recorded in the ledger. For retained contributions, it
    also reports the reading minutes and how many were edited since their version in ``data_dir``.
    """
    previous_versions = Catalog(spark, data_dir).all_versions()
    output_path = Database(spark, output_dir).location.path
    load_run = partial(PackRun, spark, data_dir, output_path, rules, template)
    load_run().refuse_other_quotas()
    ingest.merge_contribution_exports(spark, data_dir, output_path)
    run = load_run()
    withdrawals.apply_withdrawal_changes(
        run, run.catalog.or_empty("withdrawals"), run.catalog.or_empty("reinstatements")
    )
    run = load_run()
    contents, sizes = run.recorded(version_digest(), word_count())
    _rewrite_changed_packs(run, contents, sizes)

    incoming_refs = checkpoint_and_measure(
        run.database.table("incoming_contributions")
        .read()
        .select("reference")
        .distinct()
    )
    old_digests = current_with_theme(
        incoming_refs.prefilter(previous_versions, "reference"),
        version_digest().alias("old_digest"),
    )
    with_old_digests = Salting(contents, ["reference"]).join(
        contents, old_digests.select("reference", "old_digest"), "place", "left"
    )
    removals = run.database.ledger.removals()
    replacements = removals.select(
        "target_id", col("replacement").alias("reference"), lit(True).alias("is_drawn")
    )
    is_retained = isnull("is_drawn")
    minutes = reading_minutes(col("weighted_words"))
    content_stats = (
        with_old_digests.join(
            replacements.dropna().distinct(), ["target_id", "reference"], "left"
        )
        .groupBy("target_id")
        .agg(
            count_if(is_retained & (col("digest") != col("old_digest"))).alias(
                "n_edited"
            ),
            F.sum(when(is_retained, minutes)).alias("kept_minutes"),
            F.sum(minutes).alias("reading_minutes"),
        )
    )
    removal_stats = removals.groupBy("target_id").agg(
        count("*").alias("n_withdrawn"),
        count_if(col("tier") == 1).alias("n_local"),
        count_if(col("tier") > 1).alias("n_fallback"),
    )
    targets = (
        run.database.ledger.targets()
        .join(sizes, "target_id", "left")
        .fillna({"pack_ready": False})
    )
    report = (
        targets.join(content_stats, "target_id", "left")
        .join(removal_stats, "target_id", "left")
        .fillna(0)
    )
    metric_cols = ("n_withdrawn", "n_edited", "kept_minutes", "n_local", "n_fallback")
    return report.select("target_id", *metric_cols, pack_status(), "reading_minutes")


def superseded_documents(
    spark: SparkSession, data_dir: Folders, packs_dir: str | None = None
) -> DataFrame:
    """List the pack files in ``packs_dir`` that are no longer served, so that they can be deleted.

    The ``reason`` is ``reissued`` if the next edition has the same contributions, else ``withdrawn`` if any of them was
    withdrawn, else ``off_quota``. In every case, the ``withdrawn`` column lists the document's withdrawn references. A
    file orphaned by an interrupted run is ``abandoned``, and only its ``location`` and size are known.

    The job is read-only and omits files that are already deleted. ``packs_dir`` defaults to the first data directory.
    """
    input_catalog = Catalog(spark, data_dir)
    database = Database(spark, packs_dir or input_catalog.folders[0])
    catalog = Catalog(spark, input_catalog.after(database))
    pack_store = PackStore(database, catalog.stored_ledger())
    documents = checkpoint(
        pack_store.unserved().join(pack_store.editions(), "folder", "left")
    )

    statuses = standing.merged(
        catalog.standing(),
        standing.status_from_withdrawals(catalog.or_empty("withdrawals")),
    )
    document_refs = documents.select(
        "location", posexplode("references").alias("place", "reference")
    )
    ordered_refs = sort_array(collect_list(struct("place", "reference")))[
        "reference"
    ].alias("found")
    withdrawn_refs = (
        document_refs.join(
            broadcast_if_small(standing.withdrawn(statuses)), "reference"
        )
        .groupBy("location")
        .agg(ordered_refs)
    )
    reason = when(isnull("edition"), "abandoned").when(col("is_reissued"), "reissued")
    return documents.join(withdrawn_refs, "location", "left").select(
        "target_id",
        "edition",
        reason.when(col("is_spoiled"), "withdrawn")
        .otherwise("off_quota")
        .alias("reason"),
        coalesce("found", F.slice("references", 1, 0)).alias("withdrawn"),
        "location",
        "n_bytes",
    )
