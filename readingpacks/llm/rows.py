"""DataFrame helpers for size estimation, deduplication, anti joins and salting skewed keys."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from readingpacks.llm.columns import text_or_empty
from readingpacks.scale.joins import Salting, broadcast_if_small, checkpoint_and_measure
from readingpacks.scale.ranking import first_per_group

_ROW_OVERHEAD_BYTES = 64


def explode_literals(records: list[dict], schema: str) -> Column:
    """Explode each row over a small list of ``records``, embedded in the plan as literals with the given ``schema``."""
    return inline(from_json(lit(json.dumps(records)), f"array<struct<{schema}>>"))


def create_literal_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of ``records``. Reading it does not require a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_literals(records, schema))


def estimate_row_bytes(text: Column | str = "text") -> Column:
    """Estimate a row's in-memory size in bytes from the length of its text."""
    return octet_length(text_or_empty(text)).cast("long") + _ROW_OVERHEAD_BYTES


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Return the sum of :func:`estimate_row_bytes` over all rows."""
    return docs.agg(F.sum(estimate_row_bytes())).first()[0] or 0


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row per ``key``: the one that sorts last when cast to a string. All rows with a null key are kept.

    Duplicates are detected from the key column alone, so full rows are not shuffled if there are none.
    """
    ids = df.select(col(key).alias("id")).dropna()
    duplicate_keys = checkpoint_and_measure(
        ids.groupBy("id").count().filter(col("count") > 1).select(col("id").alias(key))
    )
    if not duplicate_keys.n_rows:
        return df
    duplicate_rows = df.join(duplicate_keys.for_join(), key, "left_semi").select(
        key, struct("*").alias("row")
    )
    deduplicated = first_per_group(
        duplicate_rows, [key], [col("row").cast("string").desc()]
    ).select("row.*")
    return deduplicated.unionByName(
        df.join(duplicate_keys.for_join(), key, "left_anti")
    )


def without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving all columns of ``docs``."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id")).alias("dropped")
    return docs.alias("docs").join(
        excluded_ids, col("docs.doc_id") == col("dropped.doc_id"), "left_anti"
    )


class SkewedKeys:
    """Keys whose total row ``weight`` exceeds the per-task limit, and the number of salt buckets each one needs."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], weight: Column, max_task_weight: int
    ) -> None:
        n_salts = ceil(F.sum(weight) / max_task_weight).cast("int").alias("_n_parts")
        self._keys = list(keys)
        self._crowded = checkpoint_and_measure(
            df.groupBy(*keys).agg(n_salts).filter(col("_n_parts") > 1)
        )

    def __bool__(self) -> bool:
        return self._crowded.n_rows > 0

    def with_n_parts(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        """Add each key's salt bucket count as ``output_col`` (1 if not skewed). ``id_col`` identifies each row."""
        if not self:
            return df.withColumn(output_col, lit(1))
        joined = Salting(df, self._keys).look_up(df, self._crowded, id_col, "left")
        return joined.withColumn(output_col, coalesce("_n_parts", lit(1))).drop(
            "_n_parts"
        )


def assign_salt(id_col: str, n_salts_col: str) -> Column:
    """Assign each row a salt by hashing ``id_col``."""
    return pmod(xxhash64(id_col), n_salts_col).cast("int")


def explode_salts(n_salts_col: str) -> Column:
    """Replicate each row once per salt value."""
    return explode(sequence(lit(0), col(n_salts_col) - 1))
