"""Parse written packs and validate their contents against the ledger."""

import gzip
import re
import zlib
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    when,
)

from readingpacks.functions.text import split_template
from readingpacks.scale.tasks import flat_map_rows
from readingpacks.templates import PackTemplate

# Patterns for the heading fields that may contain line breaks. All other fields have them removed before rendering.
_FIELD_PATTERNS = {"reference": r"((?s:.*?))", "published_day": r"(?s:.{0,10}?)"}


class Layout(NamedTuple):
    """Parsing rules for a document: a regex whose first group captures each reference, and the end marker."""

    reference_pattern: str
    ending: str

    @classmethod
    def of(cls, template: PackTemplate) -> Self:
        """Build the layout for documents rendered with ``template``."""
        parts = split_template(template.block.heading)
        if "reference" not in parts[1::2] or not parts[0] or not parts[-1]:
            raise ValueError(
                "to be read back, a heading must show the reference, and start and end with fixed text"
            )
        pattern = (
            _FIELD_PATTERNS.get(part, ".*?") if i % 2 else re.escape(part)
            for i, part in enumerate(parts)
        )
        return cls("".join(pattern), split_template(template.closing)[-1])


# Layout of the archived documents in the pack_files table.
ARCHIVE_LAYOUT = Layout(r"(?s)N\\degree (?=(.*?) \(lecture)", r"\end{document}")


def _parse_document(
    content: bytes | None, layout: Layout
) -> tuple[list[str] | None, bool]:
    try:
        text = gzip.decompress(content).decode() if content else None
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        text = None
    if text is None:
        return None, False
    return [
        match[1] for match in re.finditer(layout.reference_pattern, text)
    ], layout.ending in text


def parse_pack_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Replace each file's gzipped ``content`` with ``shown`` (its references, null if unreadable) and ``is_ended``."""
    metadata = files.drop("content")
    return flat_map_rows(
        files.select("content", *metadata.columns),
        lambda content, *values: [(*values, *_parse_document(content, layout))],
        ", ".join(
            [*map(" ".join, metadata.dtypes), "shown array<string>", "is_ended boolean"]
        ),
    )


def verify_pack_files(files: DataFrame, expected: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each of the parsed ``files``, and for each complete target that has no file.

    ``expected`` holds each target's ordered ``contents`` and its ``pack_ready`` flag.
    """
    actual_refs = col("shown")
    expected_refs = coalesce("contents", array())
    missing = array_except(expected_refs, actual_refs)
    unexpected = array_except(actual_refs, expected_refs)
    verdict = (
        when(actual_refs.isNull(), "unreadable")
        .when(~col("is_ended"), "unfinished")
        .when(size(missing) + size(unexpected) > 0, "wrong_contents")
        .when(actual_refs != expected_refs, "wrong_order")
        .when(col("pack_ready"), "ok")
        .otherwise("off_quota")
    )
    file_results = files.join(expected, "target_id", "left").select(
        "target_id",
        "file_no",
        verdict.alias("verdict"),
        array_size(actual_refs).cast("long").alias("n_shown"),
        sort_array(missing).alias("missing"),
        sort_array(unexpected).alias("unexpected"),
    )
    unmatched_targets = expected.filter("pack_ready").join(
        files.select("target_id").distinct(), "target_id", "left_anti"
    )
    missing_file_results = unmatched_targets.select(
        "target_id", lit("no_document").alias("verdict")
    )
    return file_results.unionByName(missing_file_results, allowMissingColumns=True)
