"""Alternatives to the tiered draw for allocating contributions to representatives."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
)

from readingpacks.functions.codes import explode_themes
from readingpacks.functions.forms import reading_minutes
from readingpacks.operators.corpus import get_eligible_contributions, word_count
from readingpacks.operators.draw import CHAPTER_KEYS
from readingpacks.operators.geography import (
    Registers,
    mailing_list,
    postcode_groups,
    recipient_keys,
)
from readingpacks.operators.ledger import find_unassigned
from readingpacks.rules import DEFAULT_RULES, LOCAL_SHARE_GOAL, DrawRules
from readingpacks.scale.concurrency import run_concurrently
from readingpacks.scale.flow import max_bipartite_flow
from readingpacks.scale.joins import broadcast_if_small, checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint
from readingpacks.scale.ranking import number_rows, exclusive_running_sum
from readingpacks.scale.sampling import (
    sample_distinct_positions,
    draw_independent_samples,
    lot,
    random_key_band,
    allocate_queue_positions,
    assign_random_positions,
)
from readingpacks.scale.tasks import flat_map_groups

_BAND_BITS_PER_POSTCODE = 8
_ORIGIN_KEYS = ["is_linked", "postcode"]


def _with_origin(pool: DataFrame, registers: Registers) -> DataFrame:
    """Add ``is_linked``, and set ``postcode`` to an empty string for contributions not linked to any recipient."""
    linked_postcodes = registers.recipient_links.select(
        "postcode", lit(True).alias("is_linked")
    ).distinct()
    is_linked = isnotnull("is_linked")
    return pool.join(linked_postcodes, "postcode", "left").withColumns(
        {
            "is_linked": is_linked,
            "postcode": when(is_linked, col("postcode")).otherwise(""),
        }
    )


def _local_position_ranges(pool: DataFrame, registers: Registers) -> DataFrame:
    """Return ``n_own``, ``n_others`` and the local position ranges (``stretches``) per recipient and theme."""
    postcode_counts = pool.groupBy("theme", *_ORIGIN_KEYS).count()
    local_offset = col("own_before")
    local_range = struct(
        local_offset,
        (local_offset + col("count")).alias("own_after"),
        (col("start") - local_offset).alias("others_before"),
    )
    local_ranges = (
        postcode_counts.withColumn(
            "start", exclusive_running_sum("count", ["theme"], _ORIGIN_KEYS)
        )
        .filter("is_linked")
        .join(registers.recipient_links, "postcode")
        .withColumn(
            "own_before", exclusive_running_sum("count", CHAPTER_KEYS, _ORIGIN_KEYS)
        )
        .groupBy(*CHAPTER_KEYS)
        .agg(
            F.sum("count").alias("n_own"), collect_list(local_range).alias("stretches")
        )
    )
    return (
        recipient_keys(registers.recipients)
        .select("target_id", explode_themes())
        .join(
            postcode_counts.groupBy("theme").agg(F.sum("count").alias("n_all")), "theme"
        )
        .join(local_ranges, CHAPTER_KEYS, "left")
        .fillna(0, ["n_own"])
        .withColumn("n_others", col("n_all") - col("n_own"))
    )


def draw_mostly_local_packs(
    contributions: DataFrame,
    registers: Registers,
    rules: DrawRules = DEFAULT_RULES,
    local_share: float = LOCAL_SHARE_GOAL,
) -> DataFrame:
    """Sample packs with up to ``local_share`` of the quota from local contributions and the rest from non-local ones.

    Each recipient's non-local set is nearly the whole corpus, so it is never materialised. Instead, a theme's
    contributions are numbered in postcode order, so a recipient's local ones form a few contiguous ranges. Ranks are
    sampled within the local and non-local sets, then mapped to positions by skipping the rows of the other set.
    """
    pool = checkpoint_and_measure(
        _with_origin(
            get_eligible_contributions(contributions, "postcode", rules=rules),
            registers,
        )
    )
    random_key = lot(rules.seed, "line", "reference")
    band = struct(
        *_ORIGIN_KEYS, random_key_band(random_key, pool.n_rows, _BAND_BITS_PER_POSTCODE)
    )
    numbered_pool = number_rows(
        pool.rows, ["theme"], band, [random_key, "reference"], "position"
    )

    local_ranges = col("stretches")

    def to_local_position(rank: Column) -> Column:
        offsets = F.filter(
            local_ranges, lambda local_range: local_range["own_before"] < rank
        )["others_before"]
        return struct(
            lit(True).alias("is_local"), (rank + array_max(offsets)).alias("position")
        )

    def to_non_local_position(rank: Column) -> Column:
        offsets = F.filter(
            local_ranges, lambda local_range: local_range["others_before"] < rank
        )["own_after"]
        position = rank + coalesce(array_max(offsets), lit(0))
        return struct(lit(False).alias("is_local"), position.alias("position"))

    n_local = least("n_own", lit(int(rules.quota * local_share + 0.5)))
    local_ranks = sample_distinct_positions(
        col("n_own"), n_local, lot(rules.seed, "inside", *CHAPTER_KEYS)
    )
    non_local_ranks = sample_distinct_positions(
        col("n_others"),
        rules.quota - n_local,
        lot(rules.seed, "outside", *CHAPTER_KEYS),
    )
    local_first_window = Window.partitionBy(*CHAPTER_KEYS).orderBy(
        desc("is_local"),
        lot(rules.seed, "order", "target_id", "reference"),
        "reference",
    )
    return (
        _local_position_ranges(pool.rows, registers)
        .select(
            *CHAPTER_KEYS,
            inline(
                concat(
                    transform(local_ranks, to_local_position),
                    transform(non_local_ranks, to_non_local_position),
                )
            )
        )
        .join(numbered_pool, ["theme", "position"])
        .select(
            *CHAPTER_KEYS,
            row_number().over(local_first_window).alias("slot"),
            "is_local",
            "reference"
        )
    )


def draw_exclusive_packs(
    contributions: DataFrame,
    ledger: DataFrame,
    recipients: DataFrame,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Allocate one additional pack per recipient from unassigned contributions, in mailing list order."""
    pool, ordered_recipients = run_concurrently(
        contributions.sparkSession,
        lambda: checkpoint_and_measure(
            find_unassigned(ledger, contributions, rules).select("reference", "theme")
        ),
        lambda: checkpoint_and_measure(
            mailing_list(recipients).select("target_id", "list_no")
        ),
    )
    numbered_pool = assign_random_positions(
        pool,
        ["theme"],
        lot(rules.seed, "exclusive", "reference"),
        ordered_recipients.n_rows * rules.quota,
    )
    offset = col("position") - 1
    return (
        numbered_pool.withColumn("list_no", floor(offset / rules.quota).cast("int") + 1)
        .join(ordered_recipients.for_join(), "list_no")
        .select(
            *CHAPTER_KEYS,
            (offset % rules.quota + 1).cast("int").alias("slot"),
            "list_no",
            "reference"
        )
    )


def assign_whole_corpus(
    contributions: DataFrame, registers: Registers, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Assign eligible contributions round-robin among their postcode's recipients, or all recipients if it has none."""
    pool = checkpoint_and_measure(
        _with_origin(
            get_eligible_contributions(
                contributions, "postcode", word_count(), rules=rules
            ),
            registers,
        )
    )
    local_recipients = registers.links("target_id").rows.withColumn(
        "is_linked", lit(True)
    )
    fallback_recipients = recipient_keys(registers.recipients).select(
        "target_id", lit(""), lit(False)
    )
    origin_window = Window.partitionBy(*_ORIGIN_KEYS)
    # Randomise the round-robin order per postcode, so remainders do not always go to the same few recipients.
    reader_index = (
        row_number().over(
            origin_window.orderBy(
                lot(rules.seed, "turn", "postcode", "target_id"), "target_id"
            )
        )
        - 1
    )
    readers = broadcast_if_small(
        local_recipients.union(fallback_recipients).withColumns(
            {"turn": reader_index, "n_readers": count("*").over(origin_window)}
        )
    )
    return (
        assign_random_positions(
            pool, _ORIGIN_KEYS, lot(rules.seed, "plan", "reference")
        )
        .join(
            readers.filter(col("turn") == 0).select(*_ORIGIN_KEYS, "n_readers"),
            _ORIGIN_KEYS,
            "left",
        )
        .withColumn("turn", (col("position") - 1) % col("n_readers"))
        .join(readers.drop("n_readers"), [*_ORIGIN_KEYS, "turn"], "left")
        .select(
            "reference",
            "theme",
            col("is_linked").alias("is_local"),
            reading_minutes(col("weighted_words")).alias("reading_minutes"),
            "target_id",
        )
    )


def _solve_max_flow(edges: Iterator[tuple], quota: int) -> Iterator[tuple]:
    supply = {}
    postcodes_by_target = defaultdict(list)
    theme = None
    for theme, _, postcode, n_available, target_id in edges:
        supply[postcode] = n_available
        postcodes_by_target[target_id].append(postcode)
    for (postcode, target_id), flow in max_bipartite_flow(
        supply, postcodes_by_target, quota
    ).items():
        yield theme, postcode, target_id, flow


def allocate_disjoint_local(
    contributions: DataFrame, registers: Registers, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Compute a maximum allocation that assigns each contribution to at most one local recipient, within the quota.

    Contributions with the same postcode and theme are interchangeable, so the matching is solved on their counts: one
    small max-flow problem per theme and connected component of districts, whose size depends only on the registers.
    The resulting flows are then mapped to individual contributions.
    """
    links = registers.recipient_links
    pool, components = run_concurrently(
        contributions.sparkSession,
        lambda: checkpoint_and_measure(
            get_eligible_contributions(contributions, "postcode", rules=rules).join(
                links, "postcode", "left_semi"
            )
        ),
        lambda: postcode_groups(registers.links("target_id").rows, "target_id"),
    )
    edges = (
        pool.rows.groupBy("theme", "postcode")
        .count()
        .join(components, "postcode")
        .join(links, "postcode")
        .select("theme", "component", "postcode", "count", "target_id")
    )
    quota = rules.quota
    flows = checkpoint(
        flat_map_groups(
            edges,
            ["theme", "component"],
            lambda component_edges: _solve_max_flow(component_edges, quota),
            "theme string, postcode string, target_id string, n_wanted bigint",
        )
    )
    group_keys = ["theme", "postcode"]
    theme_totals = broadcast_if_small(
        flows.groupBy("theme").agg(F.sum("n_wanted").alias("theme_total"))
    )
    return (
        assign_random_positions(
            pool, group_keys, lot(rules.seed, "disjoint", "reference")
        )
        .join(
            allocate_queue_positions(flows, group_keys, ["target_id"]),
            [*group_keys, "position"],
            "left",
        )
        .join(theme_totals, "theme")
        .select("reference", "theme", "target_id", "theme_total")
    )


def _select_diverse_contributions(
    shortlist: Iterator[tuple], quota: int
) -> Iterator[tuple]:
    """Fill one chapter greedily, maximising topic coverage and breaking ties by lowest topic concentration."""
    candidates = list({row[3]: row for row in sorted(shortlist)}.values())
    n_topics = max(max(topics, default=0) for *_, topics in candidates) + 1
    topic_counts = np.array(
        [
            np.bincount(np.array(topics, int), minlength=n_topics)
            for *_, topics in candidates
        ]
    )
    selected_counts = np.zeros(n_topics)
    is_selected = np.zeros(len(candidates), bool)
    for slot in range(1, min(quota, len(candidates)) + 1):
        projected_counts = selected_counts + topic_counts
        concentration = (projected_counts**2).sum(1) / np.maximum(
            projected_counts.sum(1), 1
        ) ** 2
        best_index = np.lexsort(
            (
                concentration,
                -(projected_counts > 0).sum(1),
                ~topic_counts.any(1),
                is_selected,
            )
        )[0]
        selected_counts, is_selected[best_index] = projected_counts[best_index], True
        target_id, theme, _, reference, topics = candidates[best_index]
        yield target_id, theme, slot, reference, sorted(set(topics))


def draw_diverse_packs(
    contribution_topics: DataFrame,
    registers: Registers,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Sample local packs that cover every topic raised in the district, with roughly equal representation.

    ``contribution_topics`` has the ``reference``, ``theme`` and ``postcode`` of eligible contributions, and ``topics``
    with one positive topic ID per answer. Sampling ``rules.quota`` candidates per topic lets any topic fill any number
    of slots while bounding each task's input. Contributions without a topic are selected last.
    """
    topics = coalesce("topics", array())
    topic_keys = when(size(topics) > 0, array_distinct(topics)).otherwise(array(lit(0)))
    pool = checkpoint(
        contribution_topics.withColumns(
            {"topics": topics, "topic": explode(topic_keys)}
        )
    )
    quota = rules.quota
    shortlists = draw_independent_samples(
        pool,
        ["postcode", "theme", "topic"],
        registers.recipient_links,
        [*CHAPTER_KEYS, "topic"],
        quota,
        rules.seed,
    )
    return flat_map_groups(
        shortlists.select(*CHAPTER_KEYS, "place", "reference", "topics"),
        CHAPTER_KEYS,
        lambda shortlist: _select_diverse_contributions(shortlist, quota),
        "target_id string, theme string, slot int, reference string, topics array<int>",
    )
