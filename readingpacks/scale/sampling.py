"""Deterministic random sampling that depends only on the seed and the data, never on partitioning or retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    dense_rank,
    element_at,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from readingpacks.scale.joins import MeasuredFrame, checkpoint_and_measure
from readingpacks.scale.ranking import (
    Order,
    number_rows,
    top_n_per_group,
    exclusive_running_sum,
)

Seed = int | str

ROWS_PER_BAND = 50_000
MAX_BAND_BITS = 14


def lot(seed: Seed, salt: str, *keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudo-random 64-bit key. Different salts give independent random keys."""
    return xxhash64(lit(f"{salt}/{seed}"), *keys)


def random_key_band(
    random_key: Column, n_rows: int, max_bits: int = MAX_BAND_BITS
) -> Column:
    """Bucket the random key into enough ordered, equal-width bands to distribute ``n_rows`` across tasks."""
    bits = min((n_rows // ROWS_PER_BAND).bit_length() + 1, max_bits)
    return shiftright(random_key, 64 - bits)


def assign_random_positions(
    items: MeasuredFrame,
    group_cols: Sequence[str],
    random_key: Column,
    n_needed: int | None = None,
) -> DataFrame:
    """Assign a 1-based ``position`` within each group, ordered by ``random_key``; see :func:`number_rows`."""
    order_by = [random_key, *items.rows.columns]
    if items.n_rows <= ROWS_PER_BAND:
        return items.at_once().withColumn(
            "position",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    return number_rows(
        items.rows,
        group_cols,
        random_key_band(random_key, items.n_rows),
        order_by,
        "position",
        n_needed,
    )


def sample_distinct_positions(size: Column, n: Column, random_key: Column) -> Column:
    """Return an array of ``n`` distinct positions between 1 and ``size``, or all positions if there are fewer.

    Uses Floyd's sampling algorithm: every subset is equally likely, and the cost does not depend on ``size``.
    """

    def add_position(sampled: Column, upper_bound: Column) -> Column:
        candidate = pmod(xxhash64(random_key, upper_bound), upper_bound) + 1
        return array_append(
            sampled,
            when(array_contains(sampled, candidate), upper_bound).otherwise(candidate),
        )

    size = size.cast("long")
    n = least(n, size)
    empty_array = array().cast("array<bigint>")
    return when(
        n > 0, aggregate(sequence(size - n + 1, size), empty_array, add_position)
    ).otherwise(empty_array)


def draw_independent_samples(
    items_df: DataFrame,
    group_cols: Sequence[str],
    eligibility_df: DataFrame,
    consumer_cols: Sequence[str],
    n: int,
    seed: Seed,
) -> DataFrame:
    """Sample ``n`` items per consumer from all the groups it is eligible for. ``place`` gives the sample order.

    ``eligibility_df`` is joined to the groups on their common columns. Consumers are never joined to all their
    candidates, since a widely shared group could produce billions of pairs. Instead, each consumer samples positions
    using only the group sizes. The k distinct positions sampled in a group are then mapped to its k items with the
    lowest random keys, which is equivalent to indexing into a random permutation of the whole group.
    """
    group_sizes_df = eligibility_df.join(
        items_df.groupBy(*group_cols).count(),
        [name for name in group_cols if name in eligibility_df.columns],
    )
    ranges_df = (
        group_sizes_df.withColumn(
            "start", exclusive_running_sum("count", consumer_cols, group_cols)
        )
        .groupBy(*consumer_cols)
        .agg(
            F.sum("count").alias("size"),
            sort_array(collect_list(struct("start", *group_cols))).alias("ranges"),
        )
    )
    position = col("position")
    sampled_positions = checkpoint_and_measure(
        ranges_df.withColumn(
            "position",
            explode(
                sample_distinct_positions(
                    col("size"), lit(n), lot(seed, "take", *consumer_cols)
                )
            ),
        )
        .withColumn(
            "range",
            element_at(
                F.filter("ranges", lambda group_range: group_range["start"] < position),
                -1,
            ),
        )
        .select(
            *consumer_cols,
            *(f"range.{name}" for name in group_cols if name not in consumer_cols),
            "position",
            "range.start",
        )
        .withColumn(
            "rank",
            dense_rank().over(
                Window.partitionBy(*group_cols).orderBy(position - col("start"))
            ),
        )
        .withColumn("place", lot(seed, "place", *consumer_cols, position))
        .drop("start", "position"),
        most=F.max("rank"),
        fingerprint=F.max("place"),
    )
    candidates_df = items_df.join(
        sampled_positions.for_join(sampled_positions.rows.filter(col("rank") == 1)),
        list(group_cols),
        "left_semi",
    )
    # Salt with a fingerprint of the consumers; otherwise consumers in separate calls would all get the same items.
    order_by = [
        lot(
            seed, f"item/{sampled_positions.figures['fingerprint']}", *items_df.columns
        ),
        *items_df.columns,
    ]
    top_items_df = top_n_per_group(
        candidates_df,
        group_cols,
        order_by,
        sampled_positions.figures["most"] or 0,
        "rank",
    )
    return sampled_positions.rows.join(top_items_df, [*group_cols, "rank"]).drop("rank")


def allocate_queue_positions(
    demands_df: DataFrame, group_cols: Sequence[str], queue_order: Order
) -> DataFrame:
    """Allocate ``n_wanted`` consecutive positions in its group to each consumer, in queue order.

    Returns one row per ``position``; ``n_wanted`` must be positive. Joining the result to the output of
    :func:`assign_random_positions` assigns items to all consumers at once, without replacement. If a group has too few
    items, consumers at the end of the queue get fewer than requested.
    """
    offset = col("_served")
    return (
        demands_df.withColumn(
            "_served", exclusive_running_sum("n_wanted", group_cols, queue_order)
        )
        .withColumn("position", explode(sequence(offset + 1, offset + col("n_wanted"))))
        .drop("_served")
    )
