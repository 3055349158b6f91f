"""Version ordering and deduplication for contributions and meeting reports that are ingested more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    pmod,
    raise_error,
    shiftleft,
    shiftright,
    struct,
    unix_micros,
    when,
)

from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.ranking import first_per_group, number_rows

EXPORT_ORDER = ("exported_at", "record_no", "document_no")

_RECORD_BITS = 12
_MAX_DOCUMENT_BITS = 24
_LOAD_BITS = 56


def assign_load_numbers(
    forms: DataFrame, records: DataFrame, last_load: int = 0
) -> DataFrame:
    """Assign the ``forms`` from ``records`` a ``load_no`` above ``last_load`` that increases in export order.

    Only range buckets of record numbers within each export are numbered sequentially. A form's number combines its
    bucket number, its record's offset in the bucket and its own offset in the record. This leaves gaps but avoids
    shuffling the forms.
    """
    export_micros = coalesce(unix_micros("exported_at"), lit(-(2**63)))
    bucket_cols = {
        "export": export_micros,
        "run": shiftright("record_no", _RECORD_BITS),
    }
    buckets = records.withColumns(bucket_cols).select(*bucket_cols).distinct()
    numbered_buckets = checkpoint_and_measure(
        number_rows(buckets, [], col("export"), ["run"], "run_no")
    )
    ids_per_record = 1 << min(
        _LOAD_BITS - _RECORD_BITS - numbered_buckets.n_rows.bit_length(),
        _MAX_DOCUMENT_BITS,
    )
    record_index = shiftleft("run_no", _RECORD_BITS) + pmod(
        "record_no", lit(1 << _RECORD_BITS)
    )
    overflow_error = raise_error(
        f"a record has {ids_per_record} forms or more; load fewer exports at a time"
    )
    form_offset = when(col("document_no") >= ids_per_record, overflow_error).otherwise(
        col("document_no")
    )
    joined = forms.withColumns(bucket_cols).join(
        numbered_buckets.for_join(), list(bucket_cols)
    )
    return joined.withColumn(
        "load_no", record_index * ids_per_record + form_offset + last_load
    ).drop(*bucket_cols, "run_no")


def newest_contributions(versions: DataFrame) -> DataFrame:
    """Deduplicate by reference, keeping the first load of the latest export, or the last load if none is dated."""
    load_priority = when(isnull("exported_at"), col("load_no")).otherwise(
        -col("load_no")
    )
    order = [*(desc_nulls_last(name) for name in EXPORT_ORDER), load_priority.desc()]
    return first_per_group(
        versions.filter(col("reference").isNotNull()), ["reference"], order
    )


def get_latest_version_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``reference``, ``record_no`` and ``document_no`` of incoming forms newer than all other versions."""
    sources = ((incoming, False), (stored, True))
    incoming_keys, stored_keys = (
        df.select("reference", *EXPORT_ORDER, lit(is_stored).alias("is_stored"))
        for df, is_stored in sources
    )
    latest = (
        incoming_keys.union(stored_keys)
        .groupBy("reference")
        .agg(F.max(struct(*EXPORT_ORDER, "is_stored")).alias("latest"))
    )
    return latest.filter(~col("latest.is_stored")).select(
        "reference", "latest.record_no", "latest.document_no"
    )


def newest_reports(versions: DataFrame) -> DataFrame:
    """Deduplicate by URL, keeping the row from the latest page and breaking ties by ascending field values."""
    order = [
        *(desc_nulls_last(name) for name in ("fetched_at", "page_id", "link_no")),
        *(
            asc_nulls_last(name)
            for name in ("postcode", "town", "meeting_date", "organiser", "doc")
        ),
    ]
    return first_per_group(versions.filter(col("url").isNotNull()), ["url"], order)


def with_merge_outcome(
    merged: DataFrame, stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Add an ``outcome`` column marking each merged row as ``inserted``, ``updated`` or ``kept``."""
    tagged_keys = stored.select(key, lit(False).alias("is_new")).union(
        incoming.select(key, lit(True))
    )
    outcome = (
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("kept")
    )
    return merged.join(tagged_keys.groupBy(key).agg(outcome.alias("outcome")), key)
