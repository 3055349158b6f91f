"""Jobs that record draws in the ledger and write the reading packs.

Draws are recorded before any document is written, and a pack is marked finished only after its document is written.
Restarting an interrupted run with the same ``output_dir`` thus keeps the selection and does only the remaining work.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from readingpacks.functions.codes import get_postcode_prefixes
from readingpacks.functions.forms import to_reading_hours
from readingpacks.functions.names import classify_target
from readingpacks.operators import geography, ledger, rendering
from readingpacks.operators.corpus import current_with_theme
from readingpacks.plans import indexing, ingest, statistics
from readingpacks.plans.pack_run import PackRun, pack_status
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.concurrency import run_concurrently
from readingpacks.scale.joins import broadcast_if_small
from readingpacks.scale.lineage import checkpoint
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.templates import DEFAULT_TEMPLATE, PackTemplate


def top_up_ledger(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Fill the remaining quotas of recipients and areas, appending to the stored ``ledger`` and keeping existing draws.

    Recipients take priority: their fallback tiers ignore what is drawn for areas in the same run. Targets with a
    finished pack are skipped.
    """
    run = PackRun(spark, data_dir, output_dir, rules)
    registers = run.catalog.registers()
    queue, areas = run_concurrently(
        spark,
        lambda: run.pending(run.recipient_queue(registers)),
        lambda: run.pending(geography.areas(registers.postal_communes)),
    )
    draw = run.start_draw()
    recipient_allocation, area_allocation = run_concurrently(
        spark,
        lambda: draw.for_recipients(queue, registers),
        lambda: draw.for_areas(areas),
    )
    run.record(draw, recipient_allocation, area_allocation)
    return recipient_allocation.places().union(area_allocation.places())


def recipient_packs(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Draw, record and write a pack for every representative, or just for the keys in ``only``.

    A pack is written if each theme exactly meets the quota. Otherwise its draws stay recorded and it is ``off_quota``.
    Unmatched keys are ``unknown``. Finished packs are skipped, and raise an error if their quota differs from the run's.
    """
    run = PackRun(spark, data_dir, output_dir, rules, template, only)
    registers = run.catalog.registers()
    all_recipients = geography.recipient_keys(registers.recipients)
    if not run.has_work(all_recipients):
        return run.report(all_recipients)
    draw, queue = run_concurrently(
        spark, run.start_draw, lambda: run.pending(run.recipient_queue(registers))
    )
    allocation = draw.for_recipients(queue, registers)
    return run.report(
        all_recipients,
        run.finish_draw(
            draw,
            allocation,
            lambda: broadcast_if_small(run.recipient_cover_text(registers)),
        ),
    )


def area_packs(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Draw, record and write a pack for every department and postcode, or just for the codes in ``only``.

    Unmatched codes and areas with no name in the registers are ``unknown``, and get neither draws nor a pack.
    Finished packs are skipped, and raise an error if their quota differs from the run's.
    """
    run = PackRun(spark, data_dir, output_dir, rules, template, only)
    all_areas = run.labelled_areas()
    has_label = isnotnull("label")
    draw_results = None
    if run.has_work(all_areas):
        draw, areas = run_concurrently(
            spark, run.start_draw, lambda: run.pending(all_areas)
        )
        cover_text = areas.for_join(rendering.area_cover_text(areas.rows, template))
        draw_results = run.finish_draw(
            draw, draw.for_areas(areas, eligible=has_label), lambda: cover_text
        )
    return run.report(all_areas, draw_results).withColumnRenamed(
        "n_fallback", "n_department"
    )


def assemble_packs(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Write a pack for every complete target from the draws in the ledger, and return the contents of all targets.

    With ``only``, just those targets are processed, and any missing from the ledger are omitted. Their entries, version
    keys and texts are each looked up in a sorted table, which avoids a full scan of a prepared and indexed database.
    """
    run = PackRun(spark, data_dir, output_dir, rules, template, only)
    contents, sizes = run.recorded()
    written = run.write(
        run.pending(sizes.filter("pack_ready")).rows, contents, run.all_cover_text
    )
    # Reuse the reading times computed during the write, and count words only for the remaining targets.
    reading_times = written.union(
        run.minutes_of(contents.join(written, "target_id", "left_anti"))
    )
    minutes = coalesce("minutes", lit(0))
    summaries = ledger.with_contents(sizes, contents).join(
        reading_times.toDF("target_id", "minutes"), "target_id", "left"
    )
    return summaries.select(
        "target_id",
        pack_status(),
        "contents",
        minutes.alias("reading_minutes"),
        to_reading_hours(minutes),
    )


def resume_packs(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Resume an interrupted ``assemble_packs`` run, and report which packs were ``skipped`` or ``written``."""
    run = PackRun(spark, data_dir, output_dir, rules, template)
    contents, sizes = run.recorded()
    run.write(
        run.pending(sizes.filter("pack_ready")).rows, contents, run.all_cover_text
    )
    outcome = (
        when(isnotnull("folder"), "skipped")
        .when(col("pack_ready"), "written")
        .otherwise("off_quota")
    )
    return sizes.join(run.finished_before, "target_id", "left").select(
        "target_id", outcome.alias("outcome"), col("n_held").alias("n_contributions")
    )


def _candidates_and_holdings(
    catalog: Catalog, links: DataFrame, rules: DrawRules, only: Collection[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Return the eligible contributions and the ledger's holdings. With ``only``, index lookups are sufficient."""
    entries = catalog["ledger"]
    if only is None:
        current_versions = checkpoint(
            current_with_theme(catalog.on_offer(), "postcode", "payload_chars")
        )
        return current_versions.filter(
            col("payload_chars") < rules.max_chars
        ), ledger.get_holdings(entries, current_versions)
    is_requested = col("target_id").isin(list(only))
    candidate_pool = catalog.stock(rules)
    requested_areas = (
        geography.areas(catalog["postal_communes"])
        .filter(is_requested)
        .select("target_id")
    )
    candidates = candidate_pool.entries(
        links.filter(is_requested).select("postcode").union(requested_areas)
    )
    return candidates, ledger.get_holdings(
        entries.filter(is_requested),
        candidate_pool.versions(entries.filter(is_requested)),
    )


def _compute_local_stats(
    catalog: Catalog, rules: DrawRules, only: Collection[str] | None
) -> DataFrame:
    """Compute each target's first-tier candidate count and size, and its recorded local and fallback selection counts."""
    recipient_links = catalog.registers().links("target_id").rows
    candidates, holdings = _candidates_and_holdings(
        catalog, recipient_links, rules, only
    )
    postcode_stats = candidates.groupBy("postcode")
    postcode_stats = checkpoint(
        postcode_stats.agg(
            count("*").alias("n_candidates"),
            F.sum("payload_chars").alias("candidate_chars"),
        )
    )
    area_links = postcode_stats.select(
        explode(get_postcode_prefixes(col("postcode"))).alias("target_id"), "postcode"
    )
    links = broadcast_if_small(area_links.unionByName(recipient_links))
    selections = holdings.join(
        links.withColumn("n_local", lit(1)), ["target_id", "postcode"], "left"
    )
    selections = selections.select(
        "target_id", "n_local", isnull("n_local").cast("int").alias("n_fallback")
    )
    combined = postcode_stats.join(links, "postcode").unionByName(
        selections, allowMissingColumns=True
    )
    metric_columns = ("n_candidates", "candidate_chars", "n_local", "n_fallback")
    return combined.groupBy("target_id").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def packs_from_raw_sources(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    rules: DrawRules = DEFAULT_RULES,
    template: PackTemplate = DEFAULT_TEMPLATE,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Prepare a database from the delivered files, and generate packs for all its representatives and areas.

    With ``only``, just those keys are processed, and an already prepared database is not reloaded. The draw then uses
    the postcode index, the covers use precomputed statistics, and text is read only for the drawn contributions.
    """
    database = Database(spark, output_dir)
    root = database.location.path
    folders = Catalog(spark, data_dir).after(database)
    catalog = Catalog(spark, folders)
    if only is None or not database.table("map_layer").exists():
        ingest.prepare_database(spark, data_dir, root)
    recipient_keys = area_keys = None
    if only is not None:
        if catalog.postcode_index(rules) is None:
            indexing.build_postcode_index(spark, folders, root, rules)
        recipient_keys = [key for key in only if "," in key]
        area_keys = [key for key in only if "," not in key]
    outcomes = recipient_packs(
        spark, folders, root, rules, template, recipient_keys
    ).union(area_packs(spark, folders, root, rules, template, area_keys))
    if (ranks := catalog.ranks()) is None:
        ranks = statistics.district_ranks(spark, folders, root)
    local_stats = _compute_local_stats(catalog, rules, only)
    recipient_ranks = geography.mailing_list(catalog["recipients"]).join(
        ranks, geography.DISTRICT_KEYS
    )
    return (
        outcomes.select(
            "target_id",
            classify_target(col("target_id")).alias("kind"),
            "status",
            "reading_hours",
        )
        .join(local_stats, "target_id", "left")
        .fillna(0, local_stats.columns[1:])
        .join(recipient_ranks, "target_id", "left")
        .select(
            "target_id",
            "kind",
            *local_stats.columns[1:],
            "rank_national",
            "rank_dept",
            "status",
            "reading_hours",
        )
    )
