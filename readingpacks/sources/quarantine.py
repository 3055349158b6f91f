"""Helpers for flagging invalid input records for quarantine.

Each reader returns a single DataFrame in which invalid records have a non-null ``rejection``. Writing it separates
valid and rejected rows in one pass, so sources are parsed only once and the quarantine always matches the load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

REJECTION_COLUMN = "rejection"


def rejection(reason: Column, record_no: Column, content: Column) -> Column:
    """Build the ``rejection`` struct column, which is null when ``reason`` is null. Requires a ``file_name`` column."""
    details = struct(
        "file_name",
        record_no.cast("long").alias("record_no"),
        reason.alias("reason"),
        content.cast("string").alias("content"),
    )
    return when(reason.isNotNull(), details).alias(REJECTION_COLUMN)


def get_valid_records(df: DataFrame) -> DataFrame:
    """Return the valid rows from a reader's output."""
    return df.filter(col(REJECTION_COLUMN).isNull()).drop(REJECTION_COLUMN)


def get_rejected_records(df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``record_no``, ``reason`` and ``content`` for each rejected row in a reader's output."""
    return df.filter(col(REJECTION_COLUMN).isNotNull()).select(f"{REJECTION_COLUMN}.*")
