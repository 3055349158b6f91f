"""Jobs that compute exact participation statistics."""

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import covers, participation
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.sources.exports import read_forms


def district_ranks(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Rank districts by author count, nationally and within each department, and write the ``ranks`` table."""
    catalog = Catalog(spark, data_dir)
    ranks = participation.district_ranks(catalog["contributions"], catalog.registers())
    ranks_table = Database(spark, output_dir).table("ranks").replace(ranks)
    catalog.vouch_for(ranks_table)
    return ranks_table.read()


def refresh_district_ranks(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``ranks`` table to include the new exports, and return each district's change in rank."""
    catalog = Catalog(spark, data_dir)
    # Rejected payloads have no postcode, so they do not match any district.
    exported_forms = read_forms(catalog.spread("export_records"))
    before, after = participation.ranks_before_and_after(
        catalog["contributions"], exported_forms, catalog.registers()
    )
    ranks_table = (
        Database(spark, output_dir)
        .table("ranks")
        .create_if_missing(lambda: before)
        .replace(after)
    )
    return participation.rank_changes(before, ranks_table.read())


def attribute_contributions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Attribute each current contribution to every district that its postcode overlaps."""
    catalog = Catalog(spark, data_dir)
    return participation.attributed_contributions(
        catalog["contributions"], catalog.registers()
    )


def recipient_covers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each representative's cover page data: salutation, local participation, ranks and meetings."""
    catalog = Catalog(spark, data_dir)
    contributions = catalog["contributions"]
    meeting_docs = catalog["meeting_docs"]
    cover_data = covers.recipient_covers(
        contributions, meeting_docs, catalog.registers(), catalog.ranks()
    )
    return cover_data.drop("first_name", "last_name")


def recipient_meeting_reports(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the local meetings in each representative's district, with links to their reports."""
    catalog = Catalog(spark, data_dir)
    return covers.recipient_meetings(catalog["meeting_docs"], catalog.registers())


def participation_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count contributions and authors by department, theme and author type, including all subtotals."""
    return participation.rollup(Catalog(spark, data_dir)["contributions"])


def participation_spread(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Measure the participation imbalance across districts, which is why a pack must not be treated as a poll."""
    catalog = Catalog(spark, data_dir)
    return participation.spread(catalog["contributions"], catalog.registers())


def daily_participation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute daily participation per department, with first-time authors and their running total."""
    return participation.daily(Catalog(spark, data_dir)["contributions"])


def postcode_activity_map(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write and export ``postcode_activity``: online participation and local meetings, one point per postcode."""
    catalog = Catalog(spark, data_dir)
    map_layer = participation.postcode_activity(
        catalog["postal_communes"], catalog["contributions"], catalog["meeting_docs"]
    )
    return Database(spark, output_dir).store_and_export("postcode_activity", map_layer)


def author_profiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarise activity per author, to identify prolific authors and those counted under multiple postcodes."""
    return participation.author_profiles(
        Catalog(spark, data_dir).spread("contributions")
    )


def district_yes_no(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count each district's yes/no answers and compare them with the national result."""
    catalog = Catalog(spark, data_dir)
    return participation.yes_no_tallies(catalog["contributions"], catalog.registers())


def postal_zones(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group postcodes into zones without splitting any commune, and count distinct authors per zone."""
    catalog = Catalog(spark, data_dir)
    return participation.zone_participation(
        catalog["postal_communes"], catalog["contributions"]
    )


def representativeness_weights(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Weight contributions so that all districts have equal weight, preserving each theme's total."""
    catalog = Catalog(spark, data_dir)
    return participation.representativeness_weights(
        catalog["contributions"], catalog.registers()
    )
