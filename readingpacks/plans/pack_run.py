"""Steps shared by the pack jobs: finding pending targets, drawing, recording, writing and reporting."""

from collections.abc import Callable, Collection
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, when

from readingpacks.functions.forms import reading_minutes, to_reading_hours
from readingpacks.operators import geography, ledger, rendering
from readingpacks.operators.changes import version_digest
from readingpacks.operators.corpus import current_with_theme, word_count
from readingpacks.operators.covers import recipient_covers
from readingpacks.operators.draw import Allocation, Draw, recipient_queue
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.concurrency import run_concurrently
from readingpacks.scale.joins import (
    MeasuredFrame,
    Salting,
    broadcast_if_small,
    checkpoint_and_measure,
)
from readingpacks.scale.lineage import ScratchSpace, checkpoint, empty_dataframe
from readingpacks.sources.catalog import Catalog, Database, Folders
from readingpacks.sources.shelf import PackStore
from readingpacks.templates import DEFAULT_TEMPLATE, PackTemplate

FORMS_PER_TASK = 20_000

_READING_MINUTES_SCHEMA = "target_id string, reading_minutes long"

CoverText = Callable[[], DataFrame]


def pack_status() -> Column:
    """Derive the ``status`` column from ``pack_ready``."""
    is_ready = col("pack_ready")
    return (
        when(is_ready, "complete")
        .when(~is_ready, "off_quota")
        .otherwise("unknown")
        .alias("status")
    )


class PackRun:
    """The inputs and output folder of one pack job. The output's ledger, corpus and other tables take precedence.

    Attributes:
        versions: all contribution versions, including superseded ones; selecting current versions from it is cheaper.
        finished_before: the packs that were already finished when the run started.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Folders,
        output_dir: str | None,
        rules: DrawRules = DEFAULT_RULES,
        template: PackTemplate = DEFAULT_TEMPLATE,
        only: Collection[str] | None = None,
    ) -> None:
        self.database = Database(spark, output_dir)
        self.catalog = Catalog(spark, Catalog(spark, data_dir).after(self.database))
        self.contributions, self.versions = (
            self.catalog["contributions"],
            self.catalog.all_versions(),
        )
        self.shelf = PackStore(self.database, self.catalog.stored_ledger())
        self.finished_before = self.shelf.finished()
        self._spark = spark
        self.rules = rules
        self._template = template
        self._only = None if only is None else sorted(set(only))

    def pending(self, targets: DataFrame) -> MeasuredFrame:
        """Return the requested ``targets`` with no finished pack. Raise if one was finished with a different quota."""
        quotas = self.finished_before.select("target_id", "quota")
        requested = self._chosen(targets).join(quotas, "target_id", "left")
        pending_targets = checkpoint_and_measure(
            requested.filter(~col("quota").eqNullSafe(self.rules.quota)),
            other=F.max("quota"),
        )
        if (conflicting_quota := pending_targets.figures["other"]) is not None:
            raise ValueError(
                f"{self.database.location.path} has finished packs with a quota of {conflicting_quota}; "
                f"write packs with a quota of {self.rules.quota} to another folder"
            )
        return pending_targets

    def refuse_other_quotas(self) -> None:
        """Raise the same error as :meth:`pending` if any pack was finished with a different quota."""
        self.pending(self.finished_before.select("target_id"))

    def has_work(self, targets: DataFrame) -> bool:
        """Return whether any of the ``targets`` may be pending, without reading the corpus."""
        return (self._only is None and self.shelf.is_empty()) or self.pending(
            targets
        ).n_rows > 0

    def own_ledger(self) -> DataFrame:
        """Read the output ledger, initializing it from the input ledger if it does not exist."""
        if not self.database.ledger.exists():
            input_ledger = self.catalog.stored_ledger()
            self.database.ledger.start(
                self.catalog["ledger"], input_ledger and input_ledger.standing()
            )
        return self.database.ledger.read()

    def start_draw(self, status_changes: DataFrame | None = None) -> Draw:
        """Create a draw that continues from the output ledger, treating any ``status_changes`` as already recorded."""
        entries = self.own_ledger()
        return Draw(
            self.catalog.stock(self.rules, status_changes),
            self.rules,
            entries,
            self.database.ledger.last_entry(),
        )

    def recipient_queue(self, registers: geography.Registers) -> DataFrame:
        """Build the queue of representatives for a draw."""
        return recipient_queue(self.catalog.heard_postcodes(self.rules), registers)

    def new_entries(self, draw: Draw, *allocations: Allocation) -> DataFrame | None:
        """Return all selected contributions as ledger entries, or None if there are none."""
        selections = [
            allocation.picks() for allocation in allocations if allocation.has_picks
        ]
        return (
            ledger.new_entries(reduce(DataFrame.union, selections), draw.last_entry)
            if selections
            else None
        )

    def record(self, draw: Draw, *allocations: Allocation) -> None:
        """Append all selected contributions to the ledger in a single write, skipping it if there are none."""
        if (entries := self.new_entries(draw, *allocations)) is not None:
            self.database.ledger.append(entries)

    def recorded(self, *metrics: Column) -> tuple[DataFrame, DataFrame]:
        """Return the ledger contents of the requested targets, with the ``metrics`` columns, and their pack sizes."""
        entries = self._chosen(self.catalog["ledger"])
        versions = self.versions
        if self._only is not None:
            keys = checkpoint_and_measure(entries.select("reference").distinct()).fetch(
                self.catalog.version_keys(), "reference"
            )
            versions = checkpoint_and_measure(
                current_with_theme(keys).select("load_no")
            ).fetch(versions, "load_no")
        elif metrics:
            versions = checkpoint_and_measure(
                entries.select("reference").distinct()
            ).prefilter(versions, "reference")
        holdings = ledger.get_holdings(entries, current_with_theme(versions, *metrics))
        contents = checkpoint(holdings.withColumnRenamed("entry_no", "place"))
        return contents, checkpoint(
            ledger.pack_sizes(entries, contents, self.rules.quota)
        )

    def minutes_of(self, contents: DataFrame) -> DataFrame:
        """Compute the total ``reading_minutes`` for each target in ``contents``."""
        if not (
            load_numbers := checkpoint_and_measure(
                contents.select("load_no").distinct()
            )
        ).n_rows:
            return empty_dataframe(self._spark, _READING_MINUTES_SCHEMA)
        versions = current_with_theme(
            load_numbers.fetch(self.versions, "load_no"), word_count()
        )
        word_counts = versions.select("reference", "weighted_words")
        joined = Salting(contents, ["reference"]).join(
            contents, word_counts, spread_by="place"
        )
        return joined.groupBy("target_id").agg(
            F.sum(reading_minutes(col("weighted_words"))).alias("reading_minutes")
        )

    def recipient_cover_text(self, registers: geography.Registers) -> DataFrame:
        """Render the cover text for each representative."""
        stored_stats = self.catalog.ranks(), self.catalog.derived("recipient_authors")
        authors = self.contributions.select("postcode", "author_id")
        if (
            any(stats is None for stats in stored_stats)
            and len(self.database.corpus.versions.current()) > 1
        ):
            # The covers read the authors twice; checkpoint to avoid merging the corpus parts on each read.
            authors = checkpoint(authors)
        covers = recipient_covers(
            authors, self.catalog["meeting_docs"], registers, *stored_stats
        )
        return rendering.recipient_cover_text(covers, self._template)

    def labelled_areas(self) -> DataFrame:
        """Return every area with its ``label``, which is null if the registers have no name for it."""
        postal_communes = self.catalog["postal_communes"]
        return geography.label_areas(
            geography.areas(postal_communes),
            postal_communes,
            self.catalog["departments"],
        )

    def all_cover_text(self) -> DataFrame:
        """Render the cover text for all representatives and areas."""
        area_covers = rendering.area_cover_text(self.labelled_areas(), self._template)
        return broadcast_if_small(
            self.recipient_cover_text(self.catalog.registers()).union(area_covers)
        )

    def write(
        self, targets: DataFrame, contents: DataFrame, cover_text: CoverText
    ) -> DataFrame:
        """Write packs for the complete ``targets``, superseding any existing ones, and return their reading minutes.

        ``contents`` gives the ``load_no`` at each ``place`` of each chapter. Text is fetched last and only for these
        packs. Each contribution is rendered once, even if several packs include it, and covers are built only if there
        are packs to write.
        """
        target_contents = contents.join(targets, "target_id", "left_semi")
        entries = checkpoint_and_measure(
            target_contents.select("target_id", "theme", "place", "load_no")
        )
        if not entries.n_rows:
            return empty_dataframe(self._spark, _READING_MINUTES_SCHEMA)
        load_numbers = checkpoint_and_measure(
            entries.at_once().select("load_no").distinct()
        )
        forms = load_numbers.fetch(self.versions, "load_no")
        n_cores = self._spark.sparkContext.defaultParallelism
        # Rendering is CPU-heavy per byte, so size-based partitioning would create a few long tasks and leave cores idle.
        n_partitions = n_cores * ceil(load_numbers.n_rows / (n_cores * FORMS_PER_TASK))
        repartitioned = (
            forms.repartition(n_partitions, "load_no")
            if load_numbers.n_rows > FORMS_PER_TASK
            else forms.hint("rebalance")
        )
        versions = repartitioned.select("*", version_digest())
        minutes = reading_minutes(col("weighted_words")).alias("minutes")
        rendered = rendering.render_blocks(versions, self._template.block)
        with ScratchSpace(self._spark) as scratch:
            projected = rendered.select(
                "load_no", "reference", "digest", minutes, "block"
            )
            rendered, covers, last_entry = run_concurrently(
                self._spark,
                lambda: scratch.stage(projected),
                cover_text,
                self._last_entry,
            )
            salting = Salting(
                entries.rows,
                ["load_no"],
                at_most=entries.n_rows // self.rules.pack_size,
            )
            blocks = salting.join(entries.rows, rendered, spread_by="target_id")
            content_item = struct(
                "theme", "place", struct("reference", "digest").alias("version")
            )
            summaries = blocks.groupBy("target_id").agg(
                lit(self.rules.quota).alias("quota"),
                F.sum("minutes").alias("reading_minutes"),
                to_reading_hours(F.sum("minutes")),
                sort_array(collect_list(content_item))["version"].alias("contents"),
                lit(last_entry).cast("long").alias("last_entry"),
            )
            records = checkpoint_and_measure(summaries)
            self.shelf.put(
                rendering.pack_sections(blocks, records.rows, covers, self._template),
                records,
            )
        return records.rows.select("target_id", "reading_minutes")

    def finish_draw(
        self, draw: Draw, allocation: Allocation, cover_text: CoverText
    ) -> DataFrame:
        """Record a draw, write its complete packs, and return each target's counts, ``status`` and reading hours."""
        self.record(draw, allocation)
        totals = allocation.totals(self.rules.quota)
        allocated = allocation.contents()
        contents = allocated.join(
            draw.stock.versions(allocated).select("reference", "load_no"), "reference"
        )
        self.write(totals.filter("pack_ready"), contents, cover_text)
        return totals.join(self.shelf.finished(), "target_id", "left").select(
            "target_id",
            "n_kept",
            "n_local",
            "n_fallback",
            pack_status(),
            "reading_hours",
        )

    def report(
        self, targets: DataFrame, draw_results: DataFrame | None = None
    ) -> DataFrame:
        """Union the results of :meth:`finish_draw` with rows for already finished ``targets`` and unknown keys."""
        zero_counts = ("0L AS n_local", "0L AS n_fallback")
        skipped = self.finished_before.join(
            self._chosen(targets), "target_id", "left_semi"
        ).selectExpr(
            "target_id",
            "bigint(size(contents)) AS n_kept",
            *zero_counts,
            "'complete' AS status",
            "reading_hours",
        )
        results = skipped if draw_results is None else draw_results.unionByName(skipped)
        if not self._only:
            return results
        unknown = (
            self._spark.tvf.explode(lit(self._only))
            .toDF("target_id")
            .join(targets, "target_id", "left_anti")
        )
        return results.union(
            unknown.selectExpr("target_id", "0L", *zero_counts, "'unknown'", "NULL")
        )

    def _last_entry(self) -> int | None:
        stored_ledger = self.catalog.stored_ledger()
        return stored_ledger and stored_ledger.last_entry()

    def _chosen(self, targets: DataFrame) -> DataFrame:
        return (
            targets
            if self._only is None
            else targets.filter(col("target_id").isin(self._only))
        )
