"""Approximate aggregations using fixed-size sketches, for exploring a corpus too large to count exactly each time."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    weekday,
)

from readingpacks.functions.codes import (
    has_theme,
    get_reporting_department,
    extract_theme,
)
from readingpacks.functions.dates import published_day
from readingpacks.functions.text import extract_long_words
from readingpacks.operators.corpus import (
    current_with_theme,
    free_text_answers,
    word_count,
)
from readingpacks.operators.geography import DISTRICT_KEYS, Registers

# 2 ** 14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 2_000
FREQUENT_SHARE = 0.0015
TRACKED_WORDS = 10_000


def _author_sketch() -> Column:
    # The sketch ignores empty strings, so add a prefix to count an empty ID as an author too.
    return hll_sketch_agg(concat(lit("@"), "author_id"), SKETCH_BITS).alias("authors")


def _author_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors")


def district_authors(contributions: DataFrame, registers: Registers) -> DataFrame:
    """Count rows and estimate distinct authors per district and theme, reusing postcode sketches across districts."""
    links = registers.district_links
    reference = col("reference")
    return (
        contributions.filter(has_theme(reference))
        .join(links, "postcode", "left_semi")
        .groupBy("postcode", extract_theme(reference).alias("theme"))
        .agg(count("*").alias("n_rows"), _author_sketch())
        .join(links, "postcode")
        .groupBy(*DISTRICT_KEYS, "theme")
        .agg(F.sum("n_rows").alias("n_rows"), _author_estimate())
    )


def daily_author_sketches(contributions: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of ``authors`` per ``department`` and ``day``."""
    dated_contributions = contributions.select(
        get_reporting_department(col("postcode")).alias("department"),
        published_day(col("published_at")).alias("day"),
        "author_id",
    )
    return (
        dated_contributions.dropna().groupBy("department", "day").agg(_author_sketch())
    )


def author_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per department and week, with all subtotals, by merging daily sketches."""
    weekly = sketches.withColumn("week_start", date_sub("day", weekday("day")))
    return weekly.cube("department", "week_start").agg(_author_estimate())


def length_quantiles(contributions: DataFrame) -> DataFrame:
    """Estimate weighted word count percentiles per theme, with a rank error of at most 1 / ``QUANTILE_ACCURACY``."""
    quantiles = percentile_approx(
        "weighted_words", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        current_with_theme(contributions, word_count())
        .groupBy("theme")
        .agg(
            count("*").alias("n_contributions"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("at"),
        )
        .select("theme", "n_contributions", explode("at").alias("pct", "approx_words"))
        .select("theme", "pct", "n_contributions", "approx_words")
    )


def frequent_words(contributions: DataFrame) -> DataFrame:
    """Find words whose estimated share of a theme's free text is at least ``FREQUENT_SHARE``.

    Each task emits one frequent-items sketch per theme, with a count error below 0.03% of the theme's word count.
    At most 1 / ``FREQUENT_SHARE`` words can reach the threshold, so a top-k of twice that size misses none.
    """
    candidates = call_function(
        "approx_top_k", col("word"), lit(ceil(2 / FREQUENT_SHARE)), lit(TRACKED_WORDS)
    )
    return (
        free_text_answers(contributions)
        .select("theme", explode(extract_long_words(col("answer"))).alias("word"))
        .groupBy("theme")
        .agg(candidates.alias("candidates"), count("*").alias("theme_words"))
        .select(
            "theme", inline("candidates").alias("word", "approx_count"), "theme_words"
        )
        .filter(col("approx_count") >= col("theme_words") * FREQUENT_SHARE)
    )
