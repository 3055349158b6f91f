"""Apply Python functions to Arrow batches, for formats that Spark has no built-in function for."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 2048

RowsToRows = Callable[[Iterator[tuple]], Iterable[tuple]]
BatchesToRows = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def _make_arrow_mapper(
    func: BatchesToRows, schema: str
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), ROWS_PER_BATCH):
            yield _batch(rows, arrow_schema)

    return apply_to_batches


def map_batches(df: DataFrame, func: BatchesToRows, schema: str) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield tuples matching ``schema``."""
    return df.mapInArrow(_make_arrow_mapper(func, schema), schema)


def map_partitions(df: DataFrame, func: RowsToRows, schema: str) -> DataFrame:
    """Apply ``func`` to the row tuples of each partition. It must yield tuples matching ``schema``."""
    return map_batches(df, lambda batches: func(_iter_tuples(batches)), schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as arguments. It yields zero or more tuples matching ``schema``."""
    return map_partitions(
        df, lambda rows: (result for row in rows for result in func(*row)), schema
    )


def flat_map_groups(
    df: DataFrame, group_cols: Sequence[str], func: RowsToRows, schema: str
) -> DataFrame:
    """Apply ``func`` to the row tuples of each group. Use only when the group size has a known bound."""
    return df.groupBy(*group_cols).applyInArrow(
        _make_arrow_mapper(lambda batches: func(_iter_tuples(batches)), schema), schema
    )
