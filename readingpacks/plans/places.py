"""Jobs that use the registers to map representatives to areas and list the areas that get a pack."""

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import geography
from readingpacks.sources.catalog import Catalog, Database, Folders


def build_crosswalk(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Map every representative to the communes and postcodes of their district."""
    return Catalog(spark, data_dir).registers().crosswalk()


def crosswalk_gaps(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the seats, districts, communes and postcodes missing from the crosswalk."""
    return Catalog(spark, data_dir).registers().gaps()


def export_map_layer(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Store and export ``map_layer``: the centre of each representative's district, with their pack key."""
    return Database(spark, output_dir).store_and_export(
        "map_layer", Catalog(spark, data_dir).registers().map_layer()
    )


def recipient_mailing_list(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the representatives in draw order, with their pack key and e-mail address."""
    return geography.mailing_list(Catalog(spark, data_dir)["recipients"])


def area_covers(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the departments and postcodes that get a pack, with their cover label."""
    catalog = Catalog(spark, data_dir)
    return geography.area_covers(catalog["postal_communes"], catalog["departments"])


def resolve_pack_requests(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Classify each ledger key as a person, postcode or department, and flag whether it exists in the registers."""
    catalog = Catalog(spark, data_dir)
    return geography.resolve_keys(
        catalog["ledger"],
        catalog["recipients"],
        catalog["postal_communes"],
        catalog["departments"],
    )
