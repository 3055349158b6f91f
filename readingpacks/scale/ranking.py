"""Top-N selection and row numbering within groups, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from readingpacks.scale.joins import broadcast_if_small

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SLICES = 256


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies the limit before the shuffle, so a hot group shuffles at most ``n`` rows per map task.
    It does so only for small ``n``; for larger values, the limit is first applied to hash buckets of each group.
    """

    def take_top_n(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(output_col, row_number).filter(
            col(output_col) <= n
        )

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_n(df, *group_by, pmod(xxhash64(*df.columns), lit(_SLICES))).drop(
            output_col
        )
    return take_top_n(df, *group_by)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def exclusive_running_sum(
    value_col: str, group_by: Sequence[str], order_by: Order
) -> Column:
    """Sum ``value_col`` over the preceding rows of each group. Intended for aggregated data with small groups."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    bucket: Column,
    order_by: Order,
    output_col: str,
    n_needed: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, ordered by ``bucket`` and then by ``order_by``.

    Each bucket of a group is sorted as a separate window partition, and offset by the row count of earlier buckets.
    ``df`` is read twice, and neither ``group_by`` nor ``bucket`` may be null.

    If only the first ``n_needed`` rows of each group are needed, later buckets are filtered out before the shuffle.
    """
    keys = [*group_by, "_band"]
    bucketed = df.withColumn("_band", bucket)
    offsets = (
        bucketed.groupBy(*keys)
        .count()
        .select(
            *keys, exclusive_running_sum("count", group_by, ["_band"]).alias("_offset")
        )
    )
    if n_needed is not None:
        offsets = broadcast_if_small(offsets.filter(col("_offset") < n_needed))
    row_number = col("_offset") + F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return (
        bucketed.join(offsets, keys)
        .withColumn(output_col, row_number)
        .drop("_band", "_offset")
    )
