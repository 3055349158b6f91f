"""Derive each contribution's withdrawal status from its withdrawal requests and reinstatement notices.

The status keeps only the latest timestamp of each event type. Merging is order-independent and idempotent, so
replayed, duplicate and late-arriving rows are safe.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct


def merged(*status_dfs: DataFrame | None) -> DataFrame | None:
    """Merge statuses into one row per non-null ``reference``. Skip None inputs, and return None if none remain."""
    if not (input_dfs := [df for df in status_dfs if df is not None]):
        return None
    combined = reduce(DataFrame.unionByName, input_dfs).dropna(subset="reference")
    return combined.groupBy("reference").agg(
        *(F.max(name).alias(name) for name in combined.columns if name != "reference")
    )


def status_from_withdrawals(withdrawals: DataFrame) -> DataFrame:
    """Build status rows from withdrawal requests only."""
    null_columns = ("timestamp(NULL) AS reinstated_at", "bigint(NULL) AS last_removed")
    return merged(
        withdrawals.selectExpr(
            "reference", "true AS is_requested", "withdrawn_at", *null_columns
        )
    )


def status_from_reinstatements(reinstatements: DataFrame) -> DataFrame:
    """Build status rows from reinstatement notices only."""
    withdrawal_defaults = ("false AS is_requested", "timestamp(NULL) AS withdrawn_at")
    return merged(
        reinstatements.selectExpr(
            "reference",
            *withdrawal_defaults,
            "reinstated_at",
            "bigint(NULL) AS last_removed",
        )
    )


def is_withdrawn() -> Column:
    """Check for a withdrawal request with no strictly later reinstatement. Null timestamps count as the earliest."""
    is_reinstated = coalesce(
        col("reinstated_at") > col("withdrawn_at"), isnotnull("reinstated_at")
    )
    return col("is_requested") & ~is_reinstated


def withdrawn(status_df: DataFrame | None) -> DataFrame | None:
    """Return each withdrawn ``reference``, or None if ``status_df`` is None."""
    return (
        None
        if status_df is None
        else status_df.filter(is_withdrawn()).select("reference")
    )


def get_status_changes(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into ``existing`` and return new or changed rows, with the prior state in ``was_withdrawn``."""
    if existing is None:
        return incoming.withColumn("was_withdrawn", lit(False))
    status_struct = struct("is_requested", "withdrawn_at", "reinstated_at")
    before = existing.select(
        "reference",
        status_struct.alias("before"),
        is_withdrawn().alias("was_withdrawn"),
    )
    changed = (
        merged(existing, incoming)
        .join(before, "reference", "left")
        .filter(~status_struct.eqNullSafe(col("before")))
    )
    return changed.drop("before").fillna({"was_withdrawn": False})
