"""Sample contributions to fill each target's per-theme quota, preferring the geographically closest.

The state has one row per *chapter*, i.e. per (target, theme). Each tier is a set-based pass that builds a shortlist
for every unfilled chapter and shuffles only references and postcodes. A quota-sized shortlist is always enough,
because each candidate already assigned to the target also means one less slot to fill.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from readingpacks.functions.codes import (
    department_of,
    explode_themes,
    get_postcode_prefixes,
    is_out_of_area,
)
from readingpacks.operators.geography import Registers, mailing_list
from readingpacks.operators.ledger import get_target_holdings
from readingpacks.operators.stock import CandidatePool
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.joins import MeasuredFrame, checkpoint_and_measure
from readingpacks.scale.ranking import top_n_per_group
from readingpacks.scale.sampling import (
    draw_independent_samples,
    lot,
    allocate_queue_positions,
    assign_random_positions,
)

CHAPTER_KEYS = ["target_id", "theme"]
# Look up ledger entries by key for up to this many targets. Above that, scan the full ledger.
MAX_LOOKUP_TARGETS = 64


@dataclass(frozen=True)
class Allocation:
    """The result of a draw.

    Attributes:
        chapters: One row per target and theme, with the target's columns, the number of existing assignments
            (``n_held``), their earliest references up to the quota (``held``), the new ``picks`` as
            (``reference``, ``tier``) structs, and the number of unfilled slots (``n_wanted``).
        eligible: Predicate matching the chapters included in the draw.
        has_picks: Whether the draw filled any slot.
    """

    chapters: DataFrame
    eligible: Column
    has_picks: bool

    def picks(self) -> DataFrame:
        """Return one row per new pick, numbered by ``slot``."""
        return self._slots(col("picks"))

    def places(self) -> DataFrame:
        """Return one row per slot open before the draw; ``reference`` and ``tier`` are null if it is still unfilled."""
        padded_picks = concat("picks", array_repeat(lit(None), col("n_wanted")))
        return self._slots(padded_picks).withColumn(
            "is_local", col("tier").eqNullSafe(1)
        )

    def contents(self) -> DataFrame:
        """Return the ``reference`` at each position (``place``) of each chapter, existing assignments first."""
        ordered_references = concat("held", "picks.reference")
        return self.chapters.select(
            *CHAPTER_KEYS, posexplode(ordered_references).alias("place", "reference")
        )

    def totals(self, quota: int) -> DataFrame:
        """Count existing, first-tier and fallback assignments per target, with ``pack_ready`` for eligible targets."""
        n_picks = size("picks")
        n_local = size(F.filter("picks.tier", lambda tier: tier == 1))
        return self.chapters.groupBy("target_id").agg(
            F.sum("n_held").alias("n_kept"),
            F.sum(n_local).alias("n_local"),
            F.sum(n_picks - n_local).alias("n_fallback"),
            bool_and(when(self.eligible, col("n_held") + n_picks == quota)).alias(
                "pack_ready"
            ),
        )

    def _slots(self, picks: Column) -> DataFrame:
        exploded = self.chapters.select(
            *CHAPTER_KEYS, posexplode(picks).alias("place", "pick")
        )
        return exploded.select(
            *CHAPTER_KEYS, (col("place") + 1).alias("slot"), "pick.*"
        )


@dataclass(frozen=True)
class _Tier:
    """A sampling tier, defined by a chapter eligibility predicate and a shortlist builder.

    ``shortlists`` takes the pending chapters and all chapters, and returns rows with a ``place`` and a ``reference``,
    or None if the result is known to be empty.
    """

    is_for: Column
    shortlists: Callable[[DataFrame, MeasuredFrame], DataFrame | None]

    def is_open(self) -> Column:
        return self.is_for & (col("n_wanted") > 0)


def recipient_queue(author_postcodes: DataFrame, registers: Registers) -> DataFrame:
    """Return each recipient's ``list_no`` and ``is_silent``, which is true if none of their postcodes has an author."""
    postcode_counts = (
        author_postcodes.join(registers.recipient_links, "postcode")
        .groupBy("target_id")
        .count()
    )
    recipients = mailing_list(registers.recipients).join(
        postcode_counts, "target_id", "left"
    )
    return recipients.select("target_id", "list_no", isnull("count").alias("is_silent"))


def _with_reference_lists(
    chapters: DataFrame, references: DataFrame, output_col: str
) -> DataFrame:
    """Collect each chapter's ``references`` into an array sorted by ``place``. There are never more than the quota."""
    entries = references.select(
        *CHAPTER_KEYS, struct("place", "reference").alias("entry")
    )
    chapter_cols = (
        first(column, ignorenulls=True).alias(column)
        for column in chapters.columns
        if column not in CHAPTER_KEYS
    )
    ordered_references = sort_array(collect_list("entry"))["reference"].alias(
        output_col
    )
    return (
        chapters.unionByName(entries, allowMissingColumns=True)
        .groupBy(*CHAPTER_KEYS)
        .agg(*chapter_cols, ordered_references)
    )


def _fill_chapters(chapters: DataFrame, shortlists: DataFrame, tier: int) -> DataFrame:
    """Fill each chapter's open slots in shortlist order, skipping references already assigned to it."""
    new_references = array_except(
        coalesce("shortlist", array()), concat("held", "picks.reference")
    )
    new_picks = transform(
        "taken", lambda ref: struct(ref.alias("reference"), lit(tier).alias("tier"))
    )
    return (
        _with_reference_lists(chapters, shortlists, "shortlist")
        .withColumn("taken", F.slice(new_references, 1, "n_wanted"))
        .withColumns(
            {
                "picks": concat("picks", new_picks),
                "n_wanted": col("n_wanted") - size("taken"),
            }
        )
        .drop("shortlist", "taken")
    )


class Draw:
    """Sample from the candidate pool ``stock``, optionally resuming from a ``ledger`` that ends at ``last_entry``.

    Targets may have an ``n_due`` map column that caps the number of slots this draw can fill per theme.
    """

    def __init__(
        self,
        stock: CandidatePool,
        rules: DrawRules = DEFAULT_RULES,
        ledger: DataFrame | None = None,
        last_entry: int = 0,
    ) -> None:
        self.stock = stock
        self._ledger = ledger
        self._quota = rules.quota
        self.last_entry = last_entry
        # Earlier runs took the lowest random sort keys. Reseed so an incremental draw is not biased towards newer rows.
        self._seed = f"{rules.seed}/{last_entry}" if last_entry else rules.seed

    def for_recipients(self, queue: MeasuredFrame, registers: Registers) -> Allocation:
        """Sample contributions for some or all rows of :func:`recipient_queue`.

        Tier 1 uses the recipient's own postcodes, regardless of assignments to other targets. Tier 2, for ``is_silent``
        recipients, uses contributions from outside the mainland, and tier 3 uses any contribution. Tiers 2 and 3
        allocate only unassigned contributions, in mailing list order.
        """
        links = registers.recipient_links
        local_pool = self.stock.candidates(
            queue.rows.join(links, "target_id").select("postcode")
        )
        tiers = [
            _Tier(lit(True), partial(self._from_postcodes, local_pool, links)),
            _Tier(
                col("is_silent"),
                partial(self._dealt, is_out_of_area(col("postcode")), "abroad"),
            ),
            _Tier(lit(True), partial(self._dealt, lit(True), "anywhere")),
        ]
        return self._fill(self._chapters(queue), tiers)

    def for_areas(
        self, areas: MeasuredFrame, eligible: Column | None = None
    ) -> Allocation:
        """Sample contributions for the departments and postcodes in ``areas``, optionally only the ``eligible`` ones.

        Tier 1 uses postcodes prefixed by the area's code, and tier 2 the rest of its department. Areas are sampled
        independently, with no national fallback.
        """
        area_code = col("target_id")
        eligible = lit(True) if eligible is None else eligible
        tiers = [
            _Tier(
                eligible,
                partial(
                    self._from_own_area,
                    self.stock.candidates(areas.rows.select(area_code)),
                ),
            ),
            _Tier(
                eligible & (department_of(area_code) != area_code),
                self._from_department,
            ),
        ]
        return self._fill(self._chapters(areas), tiers)

    def _chapters(self, targets: MeasuredFrame) -> DataFrame:
        """Build the initial chapter state, including any existing assignments from the ledger."""
        chapters = targets.at_once().select("*", explode_themes())
        n_held = lit(0).cast("long")
        held = array().cast("array<string>")
        if self._ledger is not None:
            entries = (
                targets.fetch(self._ledger, "target_id")
                if targets.n_rows <= MAX_LOOKUP_TARGETS
                else self._ledger
            )
            versions = self.stock.versions(
                entries.join(targets.for_join(), "target_id", "left_semi")
            )
            holdings = checkpoint_and_measure(
                get_target_holdings(
                    targets, entries, versions.select("reference", "theme")
                )
            )
            counts = holdings.for_join(
                holdings.at_once().groupBy(*CHAPTER_KEYS).count()
            )
            first_entries = top_n_per_group(
                holdings.at_once(), CHAPTER_KEYS, ["entry_no"], self._quota, "place"
            )
            chapters = _with_reference_lists(
                chapters.join(counts, CHAPTER_KEYS, "left"), first_entries, "held"
            )
            n_held = coalesce("count", n_held)
            held = col("held")
        n_wanted = greatest(self._quota - n_held, lit(0))
        if "n_due" in targets.rows.columns:
            n_wanted = least(
                n_wanted, coalesce(try_element_at("n_due", "theme"), lit(0))
            )
        return chapters.select(
            *targets.rows.columns,
            "theme",
            n_held.alias("n_held"),
            held.alias("held"),
            array().cast("array<struct<reference: string, tier: int>>").alias("picks"),
            n_wanted.cast("int").alias("n_wanted"),
        )

    def _fill(self, initial_chapters: DataFrame, tiers: Sequence[_Tier]) -> Allocation:
        """Run each tier across all chapters before the next, skipping tiers with no pending chapters."""
        metrics = {
            f"needs_{tier_no}": bool_or(tier.is_open())
            for tier_no, tier in enumerate(tiers, 1)
        }
        metrics["has_picks"] = bool_or(size("picks") > 0)
        chapters = checkpoint_and_measure(initial_chapters, **metrics)
        for tier_no, tier in enumerate(tiers, 1):
            if not chapters.figures[f"needs_{tier_no}"]:
                continue
            if (
                shortlists := tier.shortlists(
                    chapters.at_once().filter(tier.is_open()), chapters
                )
            ) is not None:
                chapters = checkpoint_and_measure(
                    _fill_chapters(chapters.at_once(), shortlists, tier_no), **metrics
                )
        return Allocation(
            chapters.rows, tiers[0].is_for, bool(chapters.figures["has_picks"])
        )

    def _from_postcodes(
        self, pool: DataFrame, links: DataFrame, pending: DataFrame, _: MeasuredFrame
    ) -> DataFrame:
        """Sample from each recipient's postcodes independently, so districts sharing a city get different samples."""
        pool_links = pending.select(*CHAPTER_KEYS).join(links, "target_id")
        return draw_independent_samples(
            pool,
            ["postcode", "theme"],
            pool_links,
            CHAPTER_KEYS,
            self._quota,
            self._seed,
        )

    def _dealt(
        self,
        pool_filter: Column,
        salt: str,
        pending: DataFrame,
        chapters: MeasuredFrame,
    ) -> DataFrame | None:
        """Sample unassigned contributions without replacement and allocate them to chapters in mailing list order."""
        pool = self.stock.candidates().filter(pool_filter)
        if self._ledger is not None:
            pool = pool.join(
                self._ledger.select("reference").distinct(), "reference", "left_anti"
            )
        picked = chapters.for_join(
            chapters.rows.select(explode("picks.reference").alias("reference"))
        )
        available = checkpoint_and_measure(
            pool.select("reference", "theme").join(picked, "reference", "left_anti")
        )
        if not available.n_rows:
            return None
        ranked = assign_random_positions(
            available,
            ["theme"],
            lot(self._seed, salt, "reference"),
            chapters.n_rows * self._quota,
        )
        positions = allocate_queue_positions(
            pending.select(*CHAPTER_KEYS, "list_no", "n_wanted"), ["theme"], ["list_no"]
        )
        return positions.join(
            available.for_join(ranked), ["theme", "position"]
        ).withColumnRenamed("position", "place")

    def _from_own_area(
        self, pool: DataFrame, pending: DataFrame, chapters: MeasuredFrame
    ) -> DataFrame:
        """Sample each area by random sort key. A plain top-N suffices, as a contribution is in at most two areas."""
        by_area = pool.withColumn(
            "target_id", explode(get_postcode_prefixes(col("postcode")))
        )
        candidates = by_area.join(chapters.for_join(pending), CHAPTER_KEYS, "left_semi")
        random_order = [
            lot(self._seed, "own area", "target_id", "reference"),
            "reference",
        ]
        return top_n_per_group(
            candidates, CHAPTER_KEYS, random_order, self._quota, "place"
        )

    def _from_department(self, pending: DataFrame, _: MeasuredFrame) -> DataFrame:
        """Sample each area's department. Its own contributions may recur, but are skipped as already assigned."""
        pool_links = pending.select(
            *CHAPTER_KEYS, department_of(col("target_id")).alias("department")
        )
        candidates = self.stock.candidates(pool_links.select("department"))
        pool = candidates.select(
            "reference", "theme", department_of(col("postcode")).alias("department")
        )
        return draw_independent_samples(
            pool,
            ["department", "theme"],
            pool_links,
            CHAPTER_KEYS,
            self._quota,
            self._seed,
        )
