"""Column expressions for documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    transform,
    translate,
)


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given ``kind``."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
