"""The earliest-deadline-first schedule of jobs that take one slot each, computed by ranking rows instead of by a queue.

It follows Dekel and Sahni, "A parallel matching algorithm for convex bipartite graphs and applications to scheduling"
(1984). The slots form a binary tree. On the way up, each job learns whether it *fits* into each node above its
release, that is, whether it would be served there if no job came from earlier slots. On the way down, each node gives
its first half to the earliest deadlines among the jobs that fit into it or come from before it. Every step is one
running sum in order of deadline.

Several levels are worked through in one partitioning, by the node at their top. Only the jobs whose window crosses
the border of that node go on to the levels above, where all others of the node count as one *filler*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)

from readingpacks.scale.lineage import ScratchSpace
from readingpacks.scale.ranking import exclusive_running_sum

LEVELS_AT_THE_BASE, LEVELS_PER_TIER = 14, 4
# Above this many overlapping time windows, a node's jobs are ranked in bands of this size instead of in a single task.
JOBS_PER_BAND = 100_000


class _SchedulingTree:
    def __init__(
        self,
        order_by: Sequence[Column | str],
        n_levels: int,
        is_banded: bool,
        scratch: ScratchSpace,
    ) -> None:
        self._order = order_by
        self._n_levels = n_levels
        self._is_banded = is_banded
        self._scratch = scratch

    def placed(self, jobs: DataFrame, min_level: int = 0) -> DataFrame:
        """Add ``slot``, the first slot of the node at ``min_level`` in which each job is scheduled."""
        max_level = min(
            min_level + LEVELS_PER_TIER if min_level else LEVELS_AT_THE_BASE,
            self._n_levels,
        )
        jobs = self._grouped(jobs, "release", max_level)
        for level in range(
            min_level + 1 if min_level else 0, min(max_level + 1, self._n_levels)
        ):
            jobs = self._climb(jobs, level)
        if max_level == self._n_levels:
            jobs = jobs.withColumn("slot", lit(0).cast("long"))
        else:
            jobs = self._grouped(
                self._placed_above(self._scratch.stage(jobs), max_level),
                "slot",
                max_level,
            )
        for level in range(max_level, min_level, -1):
            jobs = self._descend(jobs, level)
        return jobs

    def _placed_above(self, jobs: DataFrame, level: int) -> DataFrame:
        start = shiftleft("top", level)
        is_local = shiftright(col("deadline") - 1, level) == col("top")
        local_jobs = jobs.filter(is_local)
        placeholders = local_jobs.groupBy(start.alias("release")).agg(
            F.sum("size").alias("size")
        )
        defaults = {
            "deadline": col("release") + 1,
            "fits": lit(1 << level),
            "band": lit(-1),
            "tier": lit(level),
        }
        upper_jobs = jobs.filter(~is_local).unionByName(
            placeholders.withColumns(defaults), allowMissingColumns=True
        )
        return local_jobs.withColumn("slot", start).unionByName(
            self.placed(upper_jobs, level).filter(col("tier") < level)
        )

    def _climb(self, jobs: DataFrame, level: int) -> DataFrame:
        """Set the ``fits`` bit for ``level``.

        Jobs that overflow a node's first half compete for its second half with the jobs that already fit there.
        """
        fits_child = _is_bit_set("fits", level - 1) if level else lit(True)
        is_candidate = (
            fits_child == _is_bit_set("release", level - 1) if level else fits_child
        )
        ranked = self._ranked(jobs, shiftright("release", level), is_candidate)
        fits = when(is_candidate, col("load") <= max(1 << level >> 1, 1)).otherwise(
            fits_child
        )
        return ranked.withColumn(
            "fits", col("fits") + shiftleft(fits.cast("long"), level)
        ).drop("load")

    def _descend(self, jobs: DataFrame, level: int) -> DataFrame:
        child_size = 1 << level - 1
        release = col("release")
        start = col("slot")
        is_candidate = (release < start) | (release < start + child_size) & _is_bit_set(
            "fits", level - 1
        )
        ranked = self._ranked(jobs, start, is_candidate)
        in_first_half = is_candidate & (col("load") <= child_size)
        return ranked.withColumn(
            "slot", start + when(in_first_half, 0).otherwise(child_size)
        ).drop("load")

    def _grouped(self, jobs: DataFrame, time_col: str, level: int) -> DataFrame:
        jobs = jobs.withColumn("top", shiftright(time_col, level))
        return jobs if self._is_banded else jobs.repartition("top")

    def _ranked(self, jobs: DataFrame, node: Column, is_candidate: Column) -> DataFrame:
        """Add ``load``, the inclusive running sum of candidate job sizes within each node."""
        jobs = jobs.withColumns(
            {"node": node, "load": when(is_candidate, col("size")).otherwise(0)}
        )

        def running_load(*partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*self._order)
            return F.sum("load").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )

        if not self._is_banded:
            return jobs.withColumn("load", running_load("top", "node")).drop("node")
        jobs = self._scratch.stage(jobs)
        keys = ["node", "band"]
        band_totals = jobs.groupBy(*keys).agg(F.sum("load").alias("load"))
        offsets = band_totals.select(
            *keys, exclusive_running_sum("load", ["node"], ["band"]).alias("before")
        )
        return (
            jobs.join(offsets, keys)
            .withColumn("load", col("before") + running_load(*keys))
            .drop("node", "before")
        )


def _is_bit_set(column: str, place: int) -> Column:
    return bit_get(column, lit(place)) == 1


def schedule_earliest_deadline_first(
    jobs: DataFrame,
    tie_breakers: Sequence[Column | str],
    n_slots: int,
    n_open: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add each job's ``slot``, assigning every slot to the released job with the earliest deadline, if any.

    Jobs need a ``release`` and a ``deadline`` of at most ``n_slots``, and a feasible schedule must exist.
    ``tie_breakers`` must uniquely order jobs with the same deadline. ``n_open`` is an upper bound on the number of time
    windows that overlap at any slot, and only affects how the work is partitioned.
    """
    order_by = ["deadline", *tie_breakers]
    is_banded = n_open > JOBS_PER_BAND
    defaults = {
        "size": lit(1).cast("long"),
        "fits": lit(0).cast("long"),
        "tier": lit(0),
        "band": lit(0),
    }
    df = jobs.withColumns(defaults)
    if is_banded:
        range_partitioned = df.repartitionByRange(
            jobs.count() // JOBS_PER_BAND + 1, *order_by
        )
        df = scratch.stage(range_partitioned.withColumn("band", spark_partition_id()))
    tree = _SchedulingTree(
        order_by, max(n_slots - 1, 1).bit_length(), is_banded, scratch
    )
    return tree.placed(df).select(*jobs.columns, "slot")
