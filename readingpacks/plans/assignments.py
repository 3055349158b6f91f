"""Reports on the ledger of recorded draws."""

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import changes, ledger
from readingpacks.operators.corpus import themed_references
from readingpacks.operators.geography import Registers, areas, recipient_keys
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.sources.catalog import Catalog, Folders
from readingpacks.sources.exports import read_forms
from readingpacks.sources.registers import (
    read_district_communes,
    read_postal_communes,
    read_recipients,
)


def quota_deficits(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Report the quota deficit per theme for every recipient, area and other target in the ledger."""
    catalog = Catalog(spark, data_dir)
    entries = catalog["ledger"]
    targets = (
        recipient_keys(catalog["recipients"])
        .union(areas(catalog["postal_communes"]).select("target_id"))
        .union(entries.select("target_id"))
    )
    return ledger.deficits(
        targets,
        ledger.get_holdings(entries, themed_references(catalog["contributions"])),
        rules.quota,
    )


def assigned_contributions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the contributions assigned to each target, in chapter order."""
    catalog = Catalog(spark, data_dir)
    return ledger.assignments(catalog["ledger"], catalog["contributions"])


def unassigned_pool(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """List the eligible contributions that are still unassigned, flagging those from outside the mainland."""
    catalog = Catalog(spark, data_dir)
    return ledger.find_unassigned(catalog["ledger"], catalog.on_offer(), rules)


def ledger_audit(
    spark: SparkSession, data_dir: Folders, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Find the ledger entries that violate the draw rules."""
    catalog = Catalog(spark, data_dir)
    return ledger.audit(catalog["ledger"], catalog["contributions"], rules)


def pack_local_share(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the local share of each representative's selection and compare it with the 75% goal."""
    catalog = Catalog(spark, data_dir)
    return ledger.local_shares(
        catalog["ledger"], catalog["contributions"], catalog.registers()
    )


def reading_coverage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the share of each department's contributions that is assigned to at least one target."""
    catalog = Catalog(spark, data_dir)
    return ledger.coverage(catalog["ledger"], catalog["contributions"])


def pack_overlap(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find targets that were assigned the same contributions, as happens when districts share a city."""
    catalog = Catalog(spark, data_dir)
    return ledger.compute_overlaps(catalog["ledger"], catalog["contributions"])


def outdated_packs(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the targets whose contributions were edited in the new exports, so that their packs can be reissued."""
    catalog = Catalog(spark, data_dir)
    exported = read_forms(catalog.spread("export_records"))
    return changes.find_outdated_selections(
        catalog["contributions"], exported, catalog["ledger"]
    )


def register_update_impact(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Preview whose local contributions and draws would change if the downloaded registers replaced those in use."""
    catalog = Catalog(spark, data_dir)
    files = catalog["registry_files"]
    new_registers = Registers(
        read_recipients(files),
        read_district_communes(files),
        read_postal_communes(files),
    )
    return changes.diff_registers(
        catalog["contributions"], catalog["ledger"], catalog.registers(), new_registers
    )
