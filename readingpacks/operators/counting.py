"""Exact distinct counts per district or recipient, where one postcode can map to many of them.

A *mention* is a row with a ``postcode``, the ``kind`` of entity to count (such as ``authors``) and the ``member``
value that identifies the entity. A null member is not counted, but still marks its postcode as present.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    create_map,
    explode,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

_COHORT_COLUMNS = ["kind", "cohort", "n_members"]


def explode_mentions(
    df: DataFrame, member_columns: dict[str, Column | str]
) -> DataFrame:
    """Unpivot each row into one mention per entry of ``member_columns``, which maps each kind to its column."""
    map_args = (
        arg for kind, member in member_columns.items() for arg in (lit(kind), member)
    )
    return df.select("postcode", explode(create_map(*map_args)).alias("kind", "member"))


def build_cohorts(
    mentions: DataFrame, links: DataFrame, *extra_columns: str
) -> DataFrame:
    """Group members that share the same set of linked postcodes into a ``cohort`` of size ``n_members``.

    A district contains either all of a cohort or none of it, so distinct counts stay exact, while the join to a city's
    districts fans out only cohorts instead of millions of rows. Returns one row per cohort, ``postcode`` and value of
    ``extra_columns``. The size of each set is bounded by the postal register.
    """
    return (
        mentions.join(links, "postcode", "left_semi")
        .groupBy("kind", "member")
        .agg(
            sort_array(collect_set(struct("postcode", *extra_columns))).alias("places")
        )
        .groupBy("kind", "places")
        .agg(
            count("member").alias("n_members"),
            sha2(to_json("places"), 256).alias("cohort"),
        )
        .select(*_COHORT_COLUMNS, inline("places"))
    )


def _sum_members_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_members")).otherwise(0))


def count_distinct_members(
    cohorts: DataFrame,
    links: DataFrame,
    group_keys: Sequence[str],
    kinds: Collection[str],
) -> DataFrame:
    """Count distinct members as ``n_<kind>`` for each group linked to a postcode in :func:`build_cohorts` output."""
    group_cohorts = (
        cohorts.join(links, "postcode").select(*group_keys, *_COHORT_COLUMNS).distinct()
    )
    return group_cohorts.groupBy(*group_keys).agg(
        *(_sum_members_where(col("kind") == kind).alias(f"n_{kind}") for kind in kinds)
    )


def count_new_members(
    mentions: DataFrame,
    links: DataFrame,
    group_keys: Sequence[str],
    kinds: Collection[str],
) -> DataFrame:
    """Count each group's distinct members (``n_<kind>``) and those it has only ``is_new`` mentions of (``new_<kind>``).

    The output ``is_new`` flag is true when all of the group's mentions are new.
    """
    is_new = col("is_new")
    kind_column = col("kind")
    return (
        build_cohorts(mentions, links, "is_new")
        .join(links, "postcode")
        .groupBy(*group_keys, *_COHORT_COLUMNS)
        .agg(bool_and(is_new).alias("is_new"))
        .groupBy(*group_keys)
        .agg(
            *(
                _sum_members_where(kind_column == kind).alias(f"n_{kind}")
                for kind in kinds
            ),
            *(
                _sum_members_where((kind_column == kind) & is_new).alias(f"new_{kind}")
                for kind in kinds
            ),
            bool_and(is_new).alias("is_new"),
        )
    )
