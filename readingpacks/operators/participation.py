"""Participation metrics by author, geography and date.

A postcode may overlap several districts. Its contributions are counted in full in each of them, so district totals
do not sum to the national totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    inline,
    isnotnull,
    lit,
    median,
    rank,
    struct,
    transform,
    try_divide,
    when,
)

from readingpacks.functions.codes import get_reporting_department, extract_theme
from readingpacks.functions.dates import published_day
from readingpacks.functions.forms import parse_yes_no
from readingpacks.operators.corpus import current, current_with_theme, word_count
from readingpacks.operators.counting import (
    build_cohorts,
    count_distinct_members,
    explode_mentions,
    count_new_members,
)
from readingpacks.operators.geography import (
    DISTRICT_KEYS,
    Registers,
    postal_zones,
    postcode_locations,
)
from readingpacks.rules import THEMES
from readingpacks.scale.joins import broadcast_if_small
from readingpacks.scale.lineage import checkpoint

# Maps each entity counted in the district rankings to its ID column.
RANKED_MEMBERS = {"authors": "author_id", "contributions": "contribution_id"}


def with_ranks(districts: DataFrame) -> DataFrame:
    """Rank districts by ``n_authors``. There is one row per district, so the unpartitioned window is small."""
    authors_desc = desc("n_authors")
    return districts.withColumns(
        {
            "rank_national": rank().over(Window.orderBy(authors_desc)).cast("long"),
            "rank_dept": rank()
            .over(Window.partitionBy("dept").orderBy(authors_desc))
            .cast("long"),
        }
    )


def district_ranks(contributions: DataFrame, registers: Registers) -> DataFrame:
    """Return distinct author and contribution counts, with ranks, for each district that has contributions."""
    links = registers.district_links
    cohorts = build_cohorts(explode_mentions(contributions, RANKED_MEMBERS), links)
    return with_ranks(
        count_distinct_members(cohorts, links, DISTRICT_KEYS, RANKED_MEMBERS)
    )


def ranks_before_and_after(
    stored: DataFrame, added: DataFrame, registers: Registers
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`district_ranks` without and with the ``added`` contributions, in one pass over both inputs."""
    stored_mentions = explode_mentions(stored, RANKED_MEMBERS).withColumn(
        "is_new", lit(False)
    )
    new_mentions = explode_mentions(added, RANKED_MEMBERS).withColumn(
        "is_new", lit(True)
    )
    counts = checkpoint(
        count_new_members(
            stored_mentions.union(new_mentions),
            registers.district_links,
            DISTRICT_KEYS,
            RANKED_MEMBERS,
        )
    )
    previous_counts = (
        (col(f"n_{entity}") - col(f"new_{entity}")).alias(f"n_{entity}")
        for entity in RANKED_MEMBERS
    )
    before = counts.filter(~col("is_new")).select(*DISTRICT_KEYS, *previous_counts)
    return with_ranks(before), with_ranks(counts.select(*before.columns))


def rank_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the updated ranks with each district's new author count and previous national rank."""
    previous_ranks = before.select(
        *DISTRICT_KEYS,
        col("n_authors").alias("authors_before"),
        col("rank_national").alias("rank_before"),
    )
    new_authors = col("n_authors") - coalesce("authors_before", lit(0))
    return after.join(previous_ranks, DISTRICT_KEYS, "left").select(
        *after.columns, new_authors.alias("new_authors"), "rank_before"
    )


def attributed_contributions(
    contributions: DataFrame, registers: Registers
) -> DataFrame:
    """Return one row per current contribution and district that its postcode overlaps."""
    n_districts = count("*").over(Window.partitionBy("postcode")).cast("int")
    links = registers.district_links.withColumn("n_districts", n_districts)
    return (
        current(contributions, "postcode", "author_id")
        .join(links, "postcode")
        .select("reference", *DISTRICT_KEYS, "postcode", "author_id", "n_districts")
    )


def rollup(contributions: DataFrame) -> DataFrame:
    """Count contributions and distinct authors over a cube of department, theme and author type."""
    dimensions = ["department", "theme", "author_type"]
    with_dimensions = current(
        contributions,
        get_reporting_department(col("postcode")).alias("department"),
        "author_type",
        "author_id",
    ).withColumn("theme", coalesce(extract_theme(col("reference")), lit("none")))
    totals = with_dimensions.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_level"),
        count("*").alias("n_contributions"),
        count_distinct("author_id").alias("n_authors"),
    )
    return totals.select("total_level", *dimensions, "n_contributions", "n_authors")


def spread(contributions: DataFrame, registers: Registers) -> DataFrame:
    """Summarise the distribution of authors across districts, per department and nationally (null ``dept``)."""
    links = registers.district_links
    author_cohorts = build_cohorts(
        explode_mentions(contributions, {"authors": "author_id"}), links
    )
    active_districts = count_distinct_members(
        author_cohorts, links, DISTRICT_KEYS, ["authors"]
    )
    district_counts = (
        registers.crosswalk()
        .select(*DISTRICT_KEYS)
        .distinct()
        .join(active_districts, DISTRICT_KEYS, "left")
        .fillna(0)
    )
    n_authors = col("n_authors")
    return district_counts.rollup("dept").agg(
        count("*").alias("n_districts"),
        count_if(n_authors == 0).alias("n_silent"),
        F.min(n_authors).alias("min_authors"),
        median(n_authors).alias("median_authors"),
        F.max(n_authors).alias("max_authors"),
        (F.max(n_authors) / F.min(when(n_authors > 0, n_authors))).alias("spread"),
    )


def daily(contributions: DataFrame) -> DataFrame:
    """Count contributions, authors and new authors per department and day. Windows hold at most one row per day."""
    dated_contributions = current(
        contributions,
        get_reporting_department(col("postcode")).alias("department"),
        published_day(col("published_at")).alias("published_day"),
        "author_id",
    ).dropna(subset=["published_day"])
    first_day = F.min("published_day").over(
        Window.partitionBy("department", "author_id")
    )
    daily_counts = (
        dated_contributions.groupBy("department", "published_day", "author_id")
        .count()
        .withColumn(
            "is_new", isnotnull("author_id") & (col("published_day") == first_day)
        )
        .groupBy("department", "published_day")
        .agg(
            F.sum("count").alias("n_contributions"),
            count("author_id").alias("n_authors"),
            count_if("is_new").alias("n_new_authors"),
        )
    )
    cumulative_window = Window.partitionBy("department").orderBy("published_day")
    return daily_counts.withColumn(
        "authors_so_far", F.sum("n_new_authors").over(cumulative_window)
    )


def postcode_activity(
    postal_communes: DataFrame, contributions: DataFrame, meeting_docs: DataFrame
) -> DataFrame:
    """Return each postcode's centroid with its online participation and local meeting counts."""
    centroids = postcode_locations(postal_communes).select(
        "postcode",
        try_divide("lon_sum", "n_located").alias("longitude"),
        try_divide("lat_sum", "n_located").alias("latitude"),
    )
    online_counts = contributions.groupBy("postcode").agg(
        count_distinct("author_id").alias("n_authors"),
        count_distinct("contribution_id").alias("n_contributions"),
    )
    meeting_counts = meeting_docs.groupBy("postcode").agg(
        count("*").alias("n_reports"),
        count_distinct("town", "meeting_date").alias("n_meetings"),
    )
    joined = centroids.join(online_counts, "postcode", "left").join(
        meeting_counts, "postcode", "left"
    )
    return joined.fillna(0, ["n_authors", "n_contributions", "n_reports", "n_meetings"])


def theme_bit(reference: Column) -> Column:
    """Encode the theme as a bit flag, so ``bit_or`` and ``bit_count`` count distinct themes with no extra shuffle."""
    theme = extract_theme(reference)
    return coalesce(
        *(when(theme == name, 1 << index) for index, name in enumerate(THEMES)), lit(0)
    )


def author_profiles(contributions: DataFrame) -> DataFrame:
    """Return each author's contribution, theme, postcode and weighted word counts, and most frequent postcode."""
    per_postcode = (
        current(contributions, "author_id", "postcode", word_count())
        .dropna(subset=["author_id"])
        .groupBy("author_id", "postcode")
        .agg(
            count("*").alias("n"),
            bit_or(theme_bit(col("reference"))).alias("themes"),
            F.sum("weighted_words").alias("weighted_words"),
        )
    )
    most_frequent = F.min(when(isnotnull("postcode"), struct(-col("n"), "postcode")))
    return per_postcode.groupBy("author_id").agg(
        F.sum("n").alias("n_contributions"),
        bit_count(bit_or("themes")).alias("n_themes"),
        count("postcode").alias("n_postcodes"),
        most_frequent["postcode"].alias("main_postcode"),
        F.sum("weighted_words").alias("weighted_words"),
    )


def yes_no_tallies(contributions: DataFrame, registers: Registers) -> DataFrame:
    """Count yes and no answers per district and question, with the district and national shares of yes."""

    def parse_vote(response: Column) -> Column:
        return struct(
            response["question_id"].alias("question_id"),
            parse_yes_no(response["answer"]).alias("is_yes"),
        )

    votes = F.filter(
        transform("responses", parse_vote), lambda vote: vote["is_yes"].isNotNull()
    )
    per_postcode = checkpoint(
        current(contributions, "postcode", votes.alias("ballots"))
        .select("postcode", inline("ballots"))
        .groupBy("postcode", "question_id")
        .agg(count_if("is_yes").alias("yes"), count_if(~col("is_yes")).alias("no"))
    )
    yes_share = F.sum("yes") / (F.sum("yes") + F.sum("no"))
    national_shares = per_postcode.groupBy("question_id").agg(
        yes_share.alias("national_share")
    )
    per_district = (
        per_postcode.join(registers.district_links, "postcode")
        .groupBy(*DISTRICT_KEYS, "question_id")
        .agg(
            F.sum("yes").alias("n_yes"),
            F.sum("no").alias("n_no"),
            yes_share.alias("yes_share"),
        )
    )
    return per_district.join(national_shares, "question_id").select(
        *per_district.columns, "national_share"
    )


def zone_participation(
    postal_communes: DataFrame, contributions: DataFrame
) -> DataFrame:
    """Return each postcode's zone and that zone's distinct author count."""
    zones = checkpoint(postal_zones(postal_communes))
    per_zone = (
        contributions.join(
            broadcast_if_small(zones.select("postcode", "zone_id")), "postcode"
        )
        .groupBy("zone_id")
        .agg(count_distinct("author_id").alias("zone_authors"))
    )
    return (
        zones.join(per_zone, "zone_id", "left")
        .fillna(0)
        .select(*zones.columns, "zone_authors")
    )


def representativeness_weights(
    contributions: DataFrame, registers: Registers, iterations: int = 20
) -> DataFrame:
    """Compute raking weights per (district, theme) cell that equalise district totals and preserve theme totals.

    A cell's weight is the product of a district factor and a theme factor, and district factors are derived from the
    theme factors. Each iteration is therefore one aggregation over the districts, with one value per theme as state.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    per_postcode = (
        current_with_theme(contributions, "postcode")
        .groupBy("postcode", "theme")
        .count()
    )
    attributed = per_postcode.join(registers.district_links, "postcode")
    district_counts = checkpoint(
        attributed.groupBy(*DISTRICT_KEYS)
        .pivot("theme", list(THEMES))
        .sum("count")
        .fillna(0)
    )
    cells = [col(theme) for theme in THEMES]
    n_districts, *theme_totals = district_counts.agg(
        count("*"), *(coalesce(F.sum(cell), lit(0)) for cell in cells)
    ).first()

    district_target = sum(theme_totals) / max(n_districts, 1)
    district_factor = district_target / sum(
        cell * col("theme_factors")[index] for index, cell in enumerate(cells)
    )
    marginal_exprs = [F.sum(district_factor * cell) for cell in cells]
    theme_factors = [1.0] * len(THEMES)
    for _ in range(iterations):
        with_factors = district_counts.withColumn("theme_factors", lit(theme_factors))
        marginals = with_factors.agg(*marginal_exprs).first()
        theme_factors = [
            total / marginal if total else 1.0
            for total, marginal in zip(theme_totals, marginals)
        ]

    weighted_cells = (
        struct(
            lit(theme).alias("theme"),
            cell.alias("n_contributions"),
            (district_factor * factor).alias("weight"),
        )
        for theme, cell, factor in zip(THEMES, cells, theme_factors)
    )
    return with_factors.select(*DISTRICT_KEYS, inline(array(*weighted_cells))).filter(
        col("n_contributions") > 0
    )
