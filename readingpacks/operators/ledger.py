"""Operations on the ledger, which records the contributions assigned to each target.

Both keys can be skewed: one target may be assigned a large part of the corpus, and one contribution may be assigned
to a very large number of targets.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from readingpacks.functions.codes import (
    department_of,
    has_theme,
    is_out_of_area,
    get_reporting_department,
    extract_theme,
)
from readingpacks.functions.names import is_person_key
from readingpacks.operators.corpus import (
    current,
    current_with_theme,
    get_eligible_contributions,
    fits,
    themed_references,
)
from readingpacks.operators.geography import Registers, recipient_keys
from readingpacks.rules import DEFAULT_RULES, LOCAL_SHARE_GOAL, THEMES, DrawRules
from readingpacks.scale.concurrency import shuffle_partitions
from readingpacks.scale.joins import MeasuredFrame, Salting, checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint
from readingpacks.scale.ranking import number_rows, top_n_per_group

READERS_PER_TILE = 256

# Entry numbers are unique, so a range bucket spanning this many bits has at most 8,192 entries.
_ENTRY_BAND_BITS = 13


def _first_entries(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("target_id", "reference").agg(
        F.min("entry_no").alias("entry_no")
    )


def get_holdings(
    ledger: DataFrame,
    contributions: DataFrame,
    reference_salting: Salting | None = None,
) -> DataFrame:
    """Return the first ``entry_no`` of each (target, reference) pair, joined to ``contributions``."""
    reference_salting = reference_salting or Salting(ledger, ["reference"])
    return reference_salting.join(
        _first_entries(ledger), contributions, spread_by="entry_no"
    )


def get_target_holdings(
    targets: MeasuredFrame, ledger: DataFrame, contributions: DataFrame
) -> DataFrame:
    """Return :func:`get_holdings` for ``targets`` only. Their count bounds rows per reference, so no key is hot."""
    target_entries = ledger.join(targets.for_join(), "target_id", "left_semi")
    return _first_entries(target_entries).join(contributions, "reference")


def pack_sizes(targets: DataFrame, holdings: DataFrame, quota: int) -> DataFrame:
    """Count each target's holdings in total and per theme, and flag whether every theme's count equals the quota."""
    theme_counts = [count_if(col("theme") == theme) for theme in THEMES]
    return (
        holdings.select("target_id", "theme")
        .unionByName(targets.select("target_id"), allowMissingColumns=True)
        .groupBy("target_id")
        .agg(
            F.count("theme").alias("n_held"),
            map_from_arrays(lit(list(THEMES)), array(*theme_counts)).alias("per_theme"),
            reduce(and_, (count == quota for count in theme_counts)).alias(
                "pack_ready"
            ),
        )
    )


def with_contents(
    targets: DataFrame, holdings: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add each target's ``contents`` array in reading order (possibly empty) and ``aggregates`` over its holdings."""
    ordered_references = sort_array(
        collect_list(struct("theme", "place", "reference"))
    )["reference"]
    joined = targets.join(
        holdings.groupBy("target_id").agg(
            ordered_references.alias("contents"), *aggregates
        ),
        "target_id",
        "left",
    )
    return joined.withColumn("contents", coalesce("contents", array()))


def deficits(targets: DataFrame, holdings: DataFrame, quota: int) -> DataFrame:
    """Return the assignment count and quota shortfall per target and theme."""
    theme_counts = pack_sizes(targets, holdings, quota).select(
        "target_id", explode("per_theme").alias("theme", "n_held"), "pack_ready"
    )
    deficit = greatest(quota - col("n_held"), lit(0))
    return theme_counts.select(
        "target_id", "theme", "n_held", deficit.alias("deficit"), "pack_ready"
    )


def new_entries(picks: DataFrame, last_entry: int) -> DataFrame:
    """Convert ``picks`` to ledger rows numbered after ``last_entry``, preserving the draw order within each pack."""
    numbered = number_rows(picks, [], col("target_id"), ["theme", "slot"], "number")
    return numbered.select(
        (col("number") + last_entry).alias("entry_no"), "target_id", "reference"
    )


def assignments(ledger: DataFrame, contributions: DataFrame) -> DataFrame:
    """Return each target's contributions with their chapter position and the number of targets assigned each one."""
    reference_salting = Salting(ledger, ["reference"])
    first_entries = checkpoint(
        _first_entries(ledger.filter(has_theme(col("reference"))))
    )
    reader_counts = first_entries.groupBy("reference").agg(
        F.count("*").alias("n_readers")
    )
    details = current_with_theme(contributions, "title", "author_id", "postcode").join(
        reader_counts, "reference"
    )
    holdings = checkpoint(
        reference_salting.join(
            first_entries, details.drop("load_no"), spread_by="entry_no"
        )
    )
    bucket = shiftright("entry_no", _ENTRY_BAND_BITS)
    return number_rows(
        holdings, ["target_id", "theme"], bucket, ["entry_no"], "chapter_place"
    ).select(
        "target_id",
        "reference",
        "theme",
        col("chapter_place").cast("int"),
        "title",
        "author_id",
        "postcode",
        "n_readers",
    )


def find_unassigned(
    ledger: DataFrame, contributions: DataFrame, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Return the eligible contributions that do not appear in the ledger."""
    unassigned = get_eligible_contributions(
        contributions, "postcode", rules=rules
    ).join(ledger.select("reference").distinct(), "reference", "left_anti")
    return unassigned.select(
        "reference",
        "theme",
        "postcode",
        is_out_of_area(col("postcode")).alias("out_of_area"),
    )


def audit(
    ledger: DataFrame, contributions: DataFrame, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ledger rows that violate a draw rule, each with the first ``problem`` that applies."""
    reference = col("reference")
    target = col("target_id")
    is_drawable = has_theme(reference) & fits(contributions, rules.max_chars)
    current_contributions = current(
        contributions, "postcode", is_drawable.alias("is_drawable")
    )
    in_area = coalesce(col("postcode").startswith(department_of(target)), lit(False))
    violation = (
        when(isnull("is_drawable"), "unknown_reference")
        .when(~col("is_drawable"), "not_drawable")
        .when(~is_person_key(target) & ~in_area, "outside_area")
    )
    first_entries = Salting(ledger, ["reference"]).join(
        _first_entries(ledger.filter(reference.isNotNull())),
        current_contributions,
        spread_by="entry_no",
        how="left",
    )
    checked = checkpoint(
        first_entries.select(
            "entry_no",
            target,
            extract_theme(reference).alias("theme"),
            violation.alias("fault"),
        )
    )
    valid = top_n_per_group(
        checked.filter(isnull("fault")),
        ["target_id", "theme"],
        ["entry_no"],
        rules.quota,
        "place",
    )

    # Join the results back on entry number, the only key that cannot be skewed.
    problem = when(reference.isNull(), "no_reference").otherwise(
        coalesce("verdict", lit("repeat"))
    )
    return (
        ledger.join(valid.select("entry_no"), "entry_no", "left_anti")
        .join(
            checked.select(
                "entry_no", coalesce("fault", lit("over_quota")).alias("verdict")
            ),
            "entry_no",
            "left",
        )
        .select("entry_no", target, reference, problem.alias("problem"))
    )


def local_shares(
    ledger: DataFrame, contributions: DataFrame, registers: Registers
) -> DataFrame:
    """Compute the share of each recipient's assigned contributions that comes from their own postcodes."""
    recipients = checkpoint_and_measure(recipient_keys(registers.recipients))
    holdings = get_target_holdings(
        recipients, ledger, current_with_theme(contributions, "postcode")
    ).join(
        registers.recipient_links.withColumn("is_local", lit(True)),
        ["target_id", "postcode"],
        "left",
    )
    n_held = F.count("reference")
    n_local = F.count("is_local")
    return (
        holdings.unionByName(recipients.rows, allowMissingColumns=True)
        .groupBy("target_id")
        .agg(
            n_held.alias("n_held"),
            n_local.alias("n_local"),
            try_divide(n_local, n_held).alias("local_share"),
            ((n_held > 0) & (n_local >= n_held * LOCAL_SHARE_GOAL)).alias("meets_goal"),
        )
    )


def coverage(ledger: DataFrame, contributions: DataFrame) -> DataFrame:
    """Compute the share of contributions assigned to at least one target, per department and theme."""
    reader_stats = (
        _first_entries(ledger)
        .groupBy("reference")
        .agg(
            F.count("*").alias("n_readers"),
            bool_or(is_person_key(col("target_id"))).alias("to_person"),
        )
    )
    return (
        current_with_theme(
            contributions, get_reporting_department(col("postcode")).alias("department")
        )
        .join(reader_stats, "reference", "left")
        .groupBy("department", "theme")
        .agg(
            F.count("*").alias("n_contributions"),
            F.count("n_readers").alias("n_assigned"),
            count_if("to_person").alias("n_to_person"),
            coalesce(F.sum("n_readers"), lit(0)).alias("n_assignments"),
            (F.count("n_readers") / F.count("*")).alias("coverage"),
        )
    )


def _count_tile_pairs(readers: DataFrame) -> DataFrame:
    """Hash each reference's readers into tiles of bounded size, and count co-occurrences of each pair of tiles."""
    n_tiles = ceil(col("n_readers") / READERS_PER_TILE)
    tiles = readers.groupBy(
        "reference",
        pmod(xxhash64("target_id"), n_tiles).alias("tile"),
        n_tiles.alias("n_tiles"),
    ).agg(sort_array(collect_list(struct("target_id", "n_held"))).alias("readers"))
    other_tiles = tiles.select("reference", "tile", "readers").toDF(
        "reference", "other_tile", "other_readers"
    )
    # Set the partition count explicitly, as AQE would size partitions before these rows are exploded.
    n_partitions = shuffle_partitions(readers.sparkSession)
    return (
        tiles.withColumn("other_tile", explode(sequence("tile", col("n_tiles") - 1)))
        .join(other_tiles, ["reference", "other_tile"])
        .repartition(n_partitions, "readers", "other_readers")
        .groupBy(
            "readers",
            "other_readers",
            (col("tile") == col("other_tile")).alias("is_same_tile"),
        )
        .count()
    )


def compute_overlaps(ledger: DataFrame, contributions: DataFrame) -> DataFrame:
    """Compute the intersection size and Jaccard index for every pair of targets that share a contribution.

    The output is pairwise, so a contribution with m readers requires at least m(m-1)/2 rows. That work is
    distributed across tasks in tiles, and contributions with the same readers, such as a pack assigned to many
    targets, are exploded only once.
    """
    reference_salting = Salting(ledger, ["reference"])
    holdings = checkpoint_and_measure(
        get_holdings(ledger, themed_references(contributions), reference_salting)
    )
    target_sizes = holdings.rows.groupBy("target_id").agg(F.count("*").alias("n_held"))
    shared = (
        holdings.rows.groupBy("reference")
        .agg(F.count("*").alias("n_readers"))
        .filter(col("n_readers") > 1)
    )
    target_salting = Salting(holdings.rows, ["target_id"], at_most=holdings.n_rows)
    readers = target_salting.join(
        reference_salting.join(holdings.rows, shared, spread_by="entry_no"),
        target_sizes,
        spread_by="entry_no",
    )

    left_id = col("one.target_id")
    right_id = col("other.target_id")
    return (
        _count_tile_pairs(readers)
        .withColumn("one", explode("readers"))
        .withColumn("other", explode("other_readers"))
        .filter(~col("is_same_tile") | (left_id < right_id))
        .groupBy(
            least(left_id, right_id).alias("target_a"),
            greatest(left_id, right_id).alias("target_b"),
            (col("one.n_held") + col("other.n_held")).alias("n_both"),
        )
        .agg(F.sum("count").alias("n_shared"))
        .withColumn("overlap", col("n_shared") / (col("n_both") - col("n_shared")))
        .drop("n_both")
    )
