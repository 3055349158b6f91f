"""Jobs that allocate contributions without writing to the ledger, and reports on the available supply.

If the data directories contain a stored ledger, all of these jobs exclude the contributions withdrawn from it.
"""

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import corpus, sharing, supply
from readingpacks.operators.draw import Draw, recipient_queue
from readingpacks.operators.geography import areas
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.concurrency import run_concurrently
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.sources.catalog import Catalog, Folders


def drawable_contributions(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """List the contributions eligible for a pack: latest versions that have a theme and are under the length limit."""
    catalog = Catalog(spark, data_dir)
    return corpus.get_eligible_listing(
        catalog.on_offer(catalog.spread("contributions")), rules
    )


def allocate_by_district(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Draw every representative's pack from scratch: own district first, then from abroad, then from anywhere."""
    catalog = Catalog(spark, data_dir)
    registers = catalog.registers()
    candidates, queue = run_concurrently(
        spark,
        lambda: catalog.stock(rules),
        lambda: checkpoint_and_measure(
            recipient_queue(catalog.heard_postcodes(rules), registers)
        ),
    )
    return Draw(candidates, rules).for_recipients(queue, registers).places()


def allocate_by_area(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Draw every department's and postcode's pack from scratch, falling back to the parent department."""
    catalog = Catalog(spark, data_dir)
    candidates, targets = run_concurrently(
        spark,
        lambda: catalog.stock(rules),
        lambda: checkpoint_and_measure(areas(catalog["postal_communes"])),
    )
    return (
        Draw(candidates, rules)
        .for_areas(targets)
        .picks()
        .select("target_id", "theme", "slot", "tier", "reference")
    )


def allocate_mostly_local(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Draw packs that are 75% local, so that each representative also receives non-local contributions."""
    catalog = Catalog(spark, data_dir)
    return sharing.draw_mostly_local_packs(
        catalog.on_offer(), catalog.registers(), rules
    )


def exclusive_draw(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Draw an additional pack per representative from the unassigned contributions, using each at most once."""
    catalog = Catalog(spark, data_dir)
    return sharing.draw_exclusive_packs(
        catalog.on_offer(), catalog["ledger"], catalog["recipients"], rules
    )


def whole_corpus_reading_plan(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Assign every contribution to exactly one representative, choosing a local one if there is any."""
    catalog = Catalog(spark, data_dir)
    return sharing.assign_whole_corpus(
        catalog.on_offer(catalog.spread("contributions")), catalog.registers(), rules
    )


def disjoint_local_allocation(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Assign as many distinct contributions as the quota allows, each to a single local representative."""
    catalog = Catalog(spark, data_dir)
    return sharing.allocate_disjoint_local(
        catalog.on_offer(), catalog.registers(), rules
    )


def recipient_supply(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Count the local contributions still available to each representative, per theme."""
    catalog = Catalog(spark, data_dir)
    return supply.recipient_supply(
        catalog.on_offer(), catalog["ledger"], catalog.registers(), rules
    )


def area_supply(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Report which areas meet a theme's quota on their own, which need their department, and which fall short."""
    catalog = Catalog(spark, data_dir)
    return supply.area_supply(catalog.on_offer(), catalog["postal_communes"], rules)


def neighbour_fallback_reach(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the hops across neighbouring districts needed to meet each theme's quota without a national fallback."""
    catalog = Catalog(spark, data_dir)
    return supply.neighbour_reach(catalog.on_offer(), catalog.registers(), rules)
