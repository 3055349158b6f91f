"""Counts of the contributions available for sampling, computed ahead of a draw."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from readingpacks.functions.codes import (
    department_of,
    explode_themes,
    get_postcode_prefixes,
)
from readingpacks.operators.corpus import get_eligible_contributions
from readingpacks.operators.geography import (
    DISTRICT_KEYS,
    Registers,
    areas,
    recipient_keys,
)
from readingpacks.operators.ledger import get_target_holdings
from readingpacks.rules import DEFAULT_RULES, THEMES, DrawRules
from readingpacks.scale.concurrency import run_concurrently
from readingpacks.scale.joins import broadcast_if_small, checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint, checkpoint_with_metrics


def recipient_supply(
    contributions: DataFrame,
    ledger: DataFrame,
    registers: Registers,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Count local contributions per recipient and theme: total, local to no one else, and not yet assigned to them."""
    eligible, recipients, postcode_links = run_concurrently(
        contributions.sparkSession,
        lambda: checkpoint(
            get_eligible_contributions(contributions, "postcode", rules=rules)
        ),
        lambda: checkpoint_and_measure(recipient_keys(registers.recipients)),
        lambda: registers.recipient_links,
    )
    is_unshared = count("*").over(Window.partitionBy("postcode")) == 1
    local_counts = (
        eligible.groupBy("postcode", "theme")
        .agg(count("*").alias("local"))
        .join(postcode_links.withColumn("is_unshared", is_unshared), "postcode")
        .select(
            "target_id",
            "theme",
            "local",
            when(col("is_unshared"), col("local")).alias("unshared"),
        )
    )
    assigned = get_target_holdings(recipients, ledger, eligible).join(
        postcode_links, ["target_id", "postcode"], "left_semi"
    )
    return (
        local_counts.unionByName(
            assigned.select("target_id", "theme", lit(1).alias("held")),
            allowMissingColumns=True,
        )
        .unionByName(
            recipients.rows.select("target_id", explode_themes()),
            allowMissingColumns=True,
        )
        .fillna(0)
        .groupBy("target_id", "theme")
        .agg(
            F.sum("local").alias("n_local"),
            F.sum("unshared").alias("n_unshared"),
            (F.sum("local") - F.sum("held")).alias("n_available"),
        )
    )


def area_supply(
    contributions: DataFrame,
    postal_communes: DataFrame,
    rules: DrawRules = DEFAULT_RULES,
) -> DataFrame:
    """Count eligible contributions per theme in each area and its department, and report which meets the quota."""
    area_counts = checkpoint(
        get_eligible_contributions(contributions, "postcode", rules=rules)
        .select(explode(get_postcode_prefixes(col("postcode"))).alias("code"), "theme")
        .groupBy("code", "theme")
        .count()
    )
    supply_level = (
        when(col("n_own") >= rules.quota, "own")
        .when(col("n_department") >= rules.quota, "department")
        .otherwise("short")
    )
    return (
        areas(postal_communes)
        .select(
            "target_id",
            explode_themes(),
            department_of(col("target_id")).alias("department"),
        )
        .join(
            area_counts.toDF("target_id", "theme", "n_own"),
            ["target_id", "theme"],
            "left",
        )
        .join(
            area_counts.toDF("department", "theme", "n_department"),
            ["department", "theme"],
            "left",
        )
        .fillna(0)
        .select(
            "target_id",
            "theme",
            "department",
            "n_own",
            "n_department",
            supply_level.alias("supply"),
        )
    )


def _expand_reach(
    reach: DataFrame, district_links: DataFrame, radius: int
) -> DataFrame:
    """Merge in the reach of the districts on each district's open frontier, keeping the minimum hops per postcode."""
    frontier_districts = (
        reach.filter("is_open_rim")
        .join(district_links.toDF("next_dept", "next_district", "postcode"), "postcode")
        .select(*DISTRICT_KEYS, "next_dept", "next_district")
        .distinct()
    )
    visited = reach.select(*DISTRICT_KEYS, "postcode", "hops")
    expanded = frontier_districts.join(
        visited.toDF("next_dept", "next_district", "postcode", "hops"),
        ["next_dept", "next_district"],
    )
    return (
        visited.union(
            expanded.select(*DISTRICT_KEYS, "postcode", col("hops") + radius + 1)
        )
        .groupBy(*DISTRICT_KEYS, "postcode")
        .agg(F.min("hops").alias("hops"))
    )


def neighbour_reach(
    contributions: DataFrame, registers: Registers, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the hops each district needs to meet each theme's quota. Districts that share a postcode are adjacent.

    The corpus is pre-aggregated to counts per postcode. Each district still below quota then more than doubles its
    search radius per iteration, so a chain of n districts takes about log2(n) iterations.
    """
    count_cols = [f"stock_{theme}" for theme in THEMES]
    district_links = registers.district_links
    postcode_counts = broadcast_if_small(
        get_eligible_contributions(contributions, "postcode", rules=rules)
        .join(district_links, "postcode", "left_semi")
        .groupBy("postcode")
        .agg(
            *(
                count_if(col("theme") == theme).alias(name)
                for theme, name in zip(THEMES, count_cols)
            )
        )
    )
    hops_window = Window.partitionBy(*DISTRICT_KEYS).orderBy("hops")
    cumulative_counts = array(
        *(coalesce(F.sum(name).over(hops_window), lit(0)) for name in count_cols)
    )

    reach = registers.links(*DISTRICT_KEYS).rows.withColumn("hops", lit(0))
    radius = 0
    while True:
        is_frontier = (col("hops") == radius) & (array_min("supplies") < rules.quota)
        reach, metrics = checkpoint_with_metrics(
            reach.join(postcode_counts, "postcode", "left")
            .select(
                *DISTRICT_KEYS, "postcode", "hops", cumulative_counts.alias("supplies")
            )
            .withColumn("is_open_rim", is_frontier),
            n_open=count_if("is_open_rim"),
        )
        if not metrics["n_open"]:
            break
        reach = _expand_reach(reach, district_links, radius)
        radius = 2 * radius + 1

    supply_by_hops = reach.select(
        *DISTRICT_KEYS,
        "hops",
        explode(map_from_arrays(lit(list(THEMES)), "supplies")).alias(
            "theme", "supply"
        ),
    )
    zero_counts = (
        registers.crosswalk()
        .select(*DISTRICT_KEYS)
        .distinct()
        .select(*DISTRICT_KEYS, lit(0), explode_themes(), lit(0))
    )
    meets_quota = col("supply") >= rules.quota
    return (
        supply_by_hops.union(zero_counts)
        .groupBy(*DISTRICT_KEYS, "theme")
        .agg(
            F.min(when(meets_quota, col("hops"))).alias("hops"),
            coalesce(F.min(when(meets_quota, col("supply"))), F.max("supply")).alias(
                "n_available"
            ),
        )
    )
