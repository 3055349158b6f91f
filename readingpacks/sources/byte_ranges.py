"""Read files of any size in parallel, with one task per byte range.

Spark's text reader splits a file on a single-byte *separator*, whose meaning depends on the preceding text. Readers
therefore make two passes: the first summarizes each range, and the second parses it from its known initial state.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, xxhash64

RANGE_FIELDS = "file long, start long, length long, file_size long"

_RECORDS_PER_BUFFER = 4096

RangeKey = tuple[int, int, int, int]


def file_key(uri_col: str = "_metadata.file_path") -> Column:
    """Hash a file URI to a numeric key. Defaults to the row's source file."""
    return xxhash64(uri_col).alias("file")


def scan_ranges(
    spark: SparkSession,
    patterns: Sequence[str],
    separator: bytes,
    file_filter: Column | None = None,
) -> DataFrame:
    """Scan the files under these paths as input for :func:`ranges`, optionally filtering on ``_metadata``."""
    records_df = spark.read.text(
        list(patterns), lineSep=separator.decode(), recursiveFileLookup=True
    )
    records_df = records_df if file_filter is None else records_df.filter(file_filter)
    range_cols = (
        f"_metadata.{name}"
        for name in ("file_block_start", "file_block_length", "file_size")
    )
    return records_df.select(file_key(), *range_cols, col("value").cast("binary"))


def ranges(
    batches: Iterable[pa.RecordBatch], separator: bytes
) -> Iterator[tuple[RangeKey, Iterator[bytes]]]:
    """Yield the key and an iterator of byte buffers for each range in a partition.

    Every buffer ends with the separator, even if the file does not. A byte-order mark is dropped.
    """

    def iter_buffers() -> Iterator[tuple[RangeKey, bytes]]:
        for batch in filter(len, batches):
            *keys, records = batch.columns
            keys = np.column_stack(keys)
            for start, end in pairwise(
                [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            ):
                for chunk in batched(
                    records[start:end].to_numpy(zero_copy_only=False),
                    _RECORDS_PER_BUFFER,
                ):
                    yield tuple(keys[start].tolist()), separator.join([*chunk, b""])

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_buffers(), itemgetter(0))
    )


def group_by_file(summaries_df: DataFrame) -> Iterator[tuple[int, list]]:
    """Collect the range summaries and group them by file, in offset order.

    Collecting is safe because the driver already holds one entry per range when it plans the scan.
    """
    return (
        (file, list(group))
        for file, group in groupby(sorted(summaries_df.collect()), itemgetter(0))
    )


def get_range_state(
    key: RangeKey, states: Mapping[RangeKey, tuple | None]
) -> tuple | None:
    """Return the state computed for a range in the first pass."""
    if key not in states:
        raise RuntimeError(
            "a file or its division into ranges changed between two readings; run the job again"
        )
    return states[key]


def reassemble_parts(
    parts_df: DataFrame, keys: list[str], max_bytes: int, *aggregates: Column
) -> DataFrame:
    """Concatenate ``text`` per ``keys``, ordered by ``start``. The text is null if it exceeds ``max_bytes``."""
    sizes_df = parts_df.groupBy(*keys).agg(
        F.sum(length("text")).alias("n_bytes"), *aggregates
    )
    within_limit_df = parts_df.join(
        sizes_df.filter(col("n_bytes") <= max_bytes), keys, "left_semi"
    )
    texts_df = within_limit_df.groupBy(*keys).agg(
        expr("listagg(text) WITHIN GROUP (ORDER BY start)").alias("text")
    )
    return sizes_df.drop("n_bytes").join(texts_df, keys, "left")
