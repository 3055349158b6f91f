"""Jobs that load delivered files into stored tables and merge later deliveries into them."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from readingpacks.functions.forms import FORM_FIELDS, response_count
from readingpacks.operators import participation
from readingpacks.operators.corpus import with_size
from readingpacks.operators.geography import Registers
from readingpacks.operators.merging import (
    assign_load_numbers,
    get_latest_version_keys,
    with_merge_outcome,
)
from readingpacks.scale.concurrency import run_concurrently
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint
from readingpacks.sources import (
    csv_ranges,
    delimited,
    deliveries,
    exports,
    json_ranges,
    listing,
    registers,
)
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.sources.corpus import Corpus
from readingpacks.sources.filesystem import Location
from readingpacks.sources.quarantine import get_valid_records, get_rejected_records
from readingpacks.sources.schemas import REPORT_FIELDS

_log = logging.getLogger(__name__)


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def import_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a folder of delivered files as raw tables for the other ingestion jobs, and return their row counts."""
    database = Database(spark, output_dir)
    tables = dict(deliveries.read_raw_tables(Location(spark, data_dir)))
    if not tables:
        raise FileNotFoundError(f"no deliveries in {data_dir}")
    return _row_counts(
        {name: database.table(name).replace(df).read() for name, df in tables.items()}
    )


def ingest_contributions(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON exports into ``contributions``, one row per form, and quarantine invalid payloads.

    Each form is stored with its size and a ``load_no`` in export order, so a late-arriving record never supersedes a
    newer one. ``import_deliveries`` splits export files with multiple top-level values into ``export_records``.
    """
    catalog = Catalog(spark, data_dir)
    forms = assign_load_numbers(
        exports.read_forms(catalog.spread("export_records")), catalog["export_records"]
    )
    table = Database(spark, output_dir).table("contributions").replace(with_size(forms))
    return table.read().select("record_no", "document_no", *FORM_FIELDS, "responses")


def _split_export(
    database: Database, export: Location, salvage: bool
) -> tuple[DataFrame, bool]:
    """Split one JSON file and return ``(records, is_valid)``. An invalid file is logged in ``rejected_records``."""
    values, valid_files, errors = json_ranges.split_exports(export, salvage=salvage)
    if len(valid_files) + len(errors) > 1:
        raise ValueError(
            f"{export.path} holds several files; import_deliveries loads those"
        )
    file_name = lit(export.path).alias("file_name")
    if not valid_files:
        reason = next(iter(errors.values()), "no JSON value")
        _log.warning("%s is damaged: %s", export.path, reason)
        rejection = export.spark.range(1).select(
            file_name, lit(None), lit(reason), lit(None)
        )
        database.table("rejected_records").append(
            rejection.toDF("file_name", "record_no", "reason", "content")
        )
    return values.selectExpr(
        "place AS record_no", "NULL AS exported_at", "payload"
    ).select("*", file_name), bool(valid_files)


def load_large_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a single JSON export of any size into ``contributions``, preserving file order.

    ``data_dir`` is the file, or a folder containing only that file. It holds either a JSON array of forms or
    concatenated forms, and is read in parallel. Non-object values are quarantined. If the file is malformed or
    truncated, nothing is loaded: it is logged in ``rejected_records``, the previous load is kept, and the result is
    empty. Use ``salvage_export`` to recover the records before the error.
    """
    database = Database(spark, output_dir)
    table = database.table("contributions")
    records, is_valid = _split_export(
        database, Location(spark, data_dir), salvage=False
    )
    if is_valid:
        table.replace(
            with_size(
                exports.read_forms(records).withColumn("load_no", col("record_no"))
            )
        )
    loaded = table.read() if is_valid else table.read().limit(0)
    return loaded.select(col("load_no").alias("place"), *FORM_FIELDS, "responses")


def salvage_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover the forms before the first parse error in a truncated or malformed JSON export of any size.

    ``data_dir`` is as for ``load_large_export``. A partial corpus must not overwrite a complete one, so the values are
    written to ``export_records`` with the file's modification time, for ``merge_contribution_exports`` to upsert. The
    error is logged in ``rejected_records``. Nothing after it is recovered, since string content can no longer be
    distinguished from JSON syntax.
    """
    database = Database(spark, output_dir)
    export = Location(spark, data_dir)
    records, _ = _split_export(database, export, salvage=True)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(export.as_pattern())
    )
    (modified_at,) = files.agg(F.max(unix_micros("modificationTime"))).first()
    timestamped = records.withColumn(
        "exported_at", timestamp_micros(lit(modified_at).cast("long"))
    )
    recovered = get_valid_records(
        exports.read_forms(database.table("export_records").replace(timestamped).read())
    )
    return recovered.select(col("record_no").alias("place"), *FORM_FIELDS, "responses")


def extract_authors(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Store and export the distinct ``authors`` from the gzipped CSV exports, and quarantine unusable files.

    If there is no ``csv_files`` table, the files are read directly from ``authors/`` in the data folder.
    """
    authors = delimited.read_authors(Catalog(spark, data_dir).csv_files())
    return Database(spark, output_dir).store_and_export("authors", authors)


def load_annotations(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``annotations`` table with the volunteers' CSV files, and quarantine invalid records.

    If there is no ``csv_files`` table, the files are read directly from ``annotations/`` in the data folder.
    """
    annotations = delimited.read_annotations(Catalog(spark, data_dir).csv_files())
    return Database(spark, output_dir).table("annotations").replace(annotations).read()


def load_large_annotations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``annotations`` table with CSV files of any size, reading each file in parallel.

    ``data_dir`` is a single file, or a folder containing only the CSV files. Multiline fields may span split
    boundaries. Invalid records are quarantined with their record number; a non-UTF-8 file is quarantined in full.
    """
    records = csv_ranges.split_records(spark, [Location(spark, data_dir).as_pattern()])
    return (
        Database(spark, output_dir)
        .table("annotations")
        .replace(delimited.typed_annotations(records))
        .read()
    )


def load_district_table(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the register of communes per electoral district as ``district_communes``, with codes of standard width."""
    communes = registers.read_district_communes(
        Catalog(spark, data_dir)["registry_files"]
    )
    return (
        Database(spark, output_dir).table("district_communes").replace(communes).read()
    )


def load_postal_points(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the GeoJSON register of postcodes as ``postal_communes``, mapping boroughs to their parent city."""
    communes = registers.read_postal_communes(
        Catalog(spark, data_dir)["registry_files"]
    )
    return Database(spark, output_dir).table("postal_communes").replace(communes).read()


def load_recipient_register(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Store the Latin-1 register of representatives as ``recipients``, and export it as UTF-8 CSV."""
    recipients = registers.read_recipients(Catalog(spark, data_dir)["registry_files"])
    return Database(spark, output_dir).store_and_export("recipients", recipients)


def prepare_database(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Build all ten working tables from the delivered files, and return their row counts.

    ``output_dir`` can then be used as the ``data_dir`` of the other jobs. A rerun overwrites every table
    except the ledger, so recorded draws are preserved across reloads.
    """
    database = Database(spark, output_dir)
    loaders = {
        "district_communes": load_district_table,
        "postal_communes": load_postal_points,
        "recipients": load_recipient_register,
        "authors": extract_authors,
        "annotations": load_annotations,
        "contributions": ingest_contributions,
    }
    load_jobs = (
        partial(loader, spark, data_dir, database.location.path)
        for loader in loaders.values()
    )
    tables = dict(zip(loaders, run_concurrently(spark, *load_jobs)))

    geo_registers = Registers(
        tables["recipients"], tables["district_communes"], tables["postal_communes"]
    )
    tables["crosswalk"], tables["ranks"], tables["map_layer"], tables["ledger"] = (
        run_concurrently(
            spark,
            lambda: database.table("crosswalk")
            .replace(geo_registers.crosswalk())
            .read(),
            lambda: database.table("ranks")
            .replace(
                participation.district_ranks(tables["contributions"], geo_registers)
            )
            .read(),
            lambda: database.store_and_export("map_layer", geo_registers.map_layer()),
            lambda: database.table("ledger").create_if_missing().read(),
        )
    )
    Catalog(spark, database.location.path).vouch_for(database.table("ranks"))
    return _row_counts(tables)


def scrape_meeting_listing(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Extract the links to local meeting reports from stored listing pages, and export them as ``meeting_links``."""
    links = checkpoint(
        listing.read_report_links(
            Catalog(spark, data_dir).spread("listing_pages")
        ).drop("fetched_at")
    )
    Database(spark, output_dir).export("meeting_links").replace(
        links.select(*REPORT_FIELDS)
    )
    return links


def get_or_create_corpus(catalog: Catalog, database: Database) -> Corpus:
    """Return the database's ``contributions``, initializing them from the catalog's current versions if missing."""
    return database.corpus.create_if_missing(
        lambda: with_size(catalog.with_origins("contributions"))
    )


def merge_contribution_exports(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exported forms into the stored ``contributions``, keeping the latest version of each.

    The first run initializes that table from the input's contributions. The exports are staged in
    ``incoming_contributions``, where invalid payloads and forms without a public reference are quarantined. Forms
    previously erased from this output are excluded.
    """
    catalog = Catalog(spark, data_dir)
    database = Database(spark, output_dir)
    forms = exports.read_forms(catalog.spread("export_records"), need_reference=True)
    if (erasures := database.table("erasures")).exists():
        forms = checkpoint_and_measure(
            erasures.read().select("reference").distinct()
        ).exclude(forms, "reference")
    staging_table = database.table("incoming_contributions")
    incoming, corpus = run_concurrently(
        spark,
        lambda: staging_table.replace(forms).read(),
        lambda: get_or_create_corpus(catalog, database),
    )
    before_merge = corpus.read()
    versions = corpus.unmerged()
    # Stale forms are never stored, so the highest load number identifies the current version, merged or not.
    latest_keys = checkpoint_and_measure(get_latest_version_keys(incoming, versions))
    if latest_keys.n_rows or not corpus.is_merged():
        max_load_no = versions.agg(F.max("load_no")).first()[0] or 0
        updates = incoming.join(
            latest_keys.for_join(), latest_keys.rows.columns, "left_semi"
        )
        corpus.upsert(with_size(assign_load_numbers(updates, incoming, max_load_no)))
    return with_merge_outcome(
        corpus.read(), before_merge, incoming, "reference"
    ).select(
        "reference",
        "contribution_id",
        "title",
        "published_at",
        "author_id",
        "postcode",
        response_count(col("responses")).alias("n_responses"),
        "outcome",
    )


def merge_meeting_docs(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly scraped report links into the stored ``meeting_docs``, keeping one row per URL."""
    catalog = Catalog(spark, data_dir)
    scraped = checkpoint(listing.read_report_links(catalog.spread("listing_pages")))
    table = (
        Database(spark, output_dir)
        .table("meeting_docs")
        .create_if_missing(lambda: catalog["meeting_docs"])
    )
    before_merge = table.read()
    merged = with_merge_outcome(
        table.upsert(scraped).read(), before_merge, scraped, "url"
    )
    return merged.select(
        "url", "postcode", "town", "meeting_date", "organiser", "doc", "outcome"
    )


def strip_value_fields(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Drop ``value``, which duplicates ``formattedValue``, from each exported form, leaving the rest unchanged."""
    return exports.strip_json_field(
        Catalog(spark, data_dir).spread("export_records"), "value"
    )


def rejected_inputs(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the records a load would quarantine, by file and reason, so that a redelivery can be requested."""
    catalog = Catalog(spark, data_dir)
    csv_files = catalog.csv_files()
    parsed_by_source = {
        "contributions": exports.read_forms(
            catalog.spread("export_records"), need_reference=True
        ),
        "authors": delimited.read_authors(csv_files),
        "annotations": delimited.read_annotations(csv_files),
    }
    rejections = (
        get_rejected_records(df).withColumn("source", lit(source))
        for source, df in parsed_by_source.items()
    )
    return (
        reduce(DataFrame.union, rejections)
        .groupBy("source", "file_name", "reason")
        .agg(
            count("*").alias("n_rejected"), F.min("record_no").alias("first_record_no")
        )
    )
