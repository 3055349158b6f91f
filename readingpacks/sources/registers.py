"""Readers for the three official registries in their published formats."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    decode,
    format_string,
    from_json,
    get,
    inline,
    lit,
    ltrim,
    nullif,
    posexplode,
    raise_error,
    size,
    split,
    when,
)

from readingpacks.operators.geography import map_boroughs_to_cities, pad_codes
from readingpacks.sources.delimited import read_records
from readingpacks.sources.schemas import DISTRICT_FIELDS

DISTRICTS_FILE = "districts.csv"
POSTCODES_FILE = "postcodes.geojson"
RECIPIENTS_FILE = "recipients.tsv"

# Maps the postal registry's GeoJSON properties to output columns.
POSTAL_PROPERTIES = {
    "code_commune_insee": "commune",
    "nom_de_la_commune": "commune_name",
    "code_postal": "postcode",
}
# Column positions (1-based) and header line count in the registry of representatives.
RECIPIENT_POSITIONS = {
    "dept": 1,
    "district": 3,
    "last_name": 5,
    "first_name": 6,
    "sex": 7,
}
RECIPIENT_HEADER_LINES = 2


def _filter_by_file_name(registry_files: DataFrame, file_name: str) -> DataFrame:
    return registry_files.filter(col("file_name") == file_name)


def read_district_communes(registry_files: DataFrame) -> DataFrame:
    """Read the communes of each electoral district and pad their codes.

    A malformed record fails the load, because skipping it would silently leave a commune without its representative.
    """
    records = read_records(_filter_by_file_name(registry_files, DISTRICTS_FILE))
    field_count_message = format_string(
        f"record %d has %d fields, not {len(DISTRICT_FIELDS)}",
        "record_no",
        size("fields"),
    )
    error_expr = raise_error(
        concat_ws(": ", "file_name", coalesce("damage", field_count_message))
    )
    validated_df = records.select(
        when(size("fields") == len(DISTRICT_FIELDS), col("fields"))
        .otherwise(error_expr)
        .alias("fields")
    )
    columns = (
        get("fields", index).alias(name) for index, name in enumerate(DISTRICT_FIELDS)
    )
    return pad_codes(validated_df.select(*columns))


def read_postal_communes(registry_files: DataFrame) -> DataFrame:
    """Read the postcodes and coordinates of each commune, mapping boroughs to their parent city."""
    properties_ddl = ", ".join(f"{key}: string" for key in POSTAL_PROPERTIES)
    schema = f"features array<struct<properties: struct<{properties_ddl}>, geometry: struct<coordinates: array<double>>>>"
    json_text = ltrim(col("content").cast("string"), lit("\ufeff"))
    features = _filter_by_file_name(registry_files, POSTCODES_FILE).select(
        inline(from_json(json_text, schema, {"mode": "FAILFAST"})["features"])
    )
    return map_boroughs_to_cities(
        features.select(
            *(
                col("properties")[key].alias(name)
                for key, name in POSTAL_PROPERTIES.items()
            ),
            get("geometry.coordinates", 0).alias("lon"),
            get("geometry.coordinates", 1).alias("lat"),
        )
    )


def read_recipients(registry_files: DataFrame) -> DataFrame:
    """Read the representatives from a Latin-1 TSV file. Empty and missing fields become null."""
    lines = _filter_by_file_name(registry_files, RECIPIENTS_FILE).select(
        posexplode(split(decode("content", "ISO-8859-1"), r"\r?\n")).alias(
            "line_no", "line"
        )
    )
    data_lines = lines.filter(
        (col("line_no") >= RECIPIENT_HEADER_LINES) & (col("line") != "")
    )
    fields = split("line", "\t")
    return data_lines.select(
        *(
            nullif(get(fields, position - 1), lit("")).alias(name)
            for name, position in RECIPIENT_POSITIONS.items()
        )
    )
