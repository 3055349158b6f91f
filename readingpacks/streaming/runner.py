"""Helpers for processing all available streaming input with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from readingpacks.sources.catalog import Database


def build_batch_writer(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    mode: str = "update",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. Tables use the batch ID to detect batches replayed after a restart."""
    return stream.writeStream.outputMode(mode).foreachBatch(write_batch)


def run_available_now(database: Database, **writers: DataStreamWriter) -> None:
    """Run streams concurrently until all available input is processed, checkpointing under ``streams/<name>``."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_path = (database.location / f"streams/{name}").path
            queries.append(
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(availableNow=True)
                .start()
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def flag_first_seen(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in each batch, with ``is_new`` true only in the first batch containing that key.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task. Partial aggregation combines them first.
    """
    timestamped_df = stream.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"), *aggregates
    )
