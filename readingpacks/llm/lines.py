"""Deduplicate lines across documents with an LSM-style index of sorted runs, using only the DataFrame API.

A *run* is a table of 128-bit line hashes, each with the document that owns the line. All runs share the same bucketing
and sort order, so a batch is filtered with sort-merge anti joins that do not shuffle the runs. The remaining hashes
become a new level-0 run. Once a level has ``fanout`` runs, they are compacted into one run at the next level, so the
number of runs grows logarithmically with the number of batches. Only hashes and line numbers are shuffled.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from readingpacks.llm.columns import ascii_lower, text_or_empty
from readingpacks.llm.rows import deduplicate_by_key
from readingpacks.scale.concurrency import shuffle_partitions
from readingpacks.scale.joins import broadcast_if_small
from readingpacks.scale.lineage import ScratchSpace
from readingpacks.sources.filesystem import Location

MIN_KEY_CHARS = 10
N_BATCHES = 4
FANOUT = 3

_WHITESPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["high", "low"]
_RUN_NAME_TEMPLATE = "level{}-batches{}to{}-buckets{}"
_COMMIT_MARKER = ".done"


class IndexRun(NamedTuple):
    """A sorted run of the hashes added by batches ``first`` through ``last``."""

    level: int
    first: int
    last: int
    n_buckets: int

    @property
    def name(self) -> str:
        """The name of the run's folder."""
        return _RUN_NAME_TEMPLATE.format(*self)


class LineIndex:
    """A single-writer index of runs stored in ``folder``. A run becomes visible once its commit marker is written.

    ``n_buckets`` applies only to a new index and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = FANOUT,
        n_buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("it takes at least two runs to compact")
        self._spark = spark
        self._location = Location(spark, folder)
        self._fanout = fanout
        self._n_buckets = next(
            (run.n_buckets for run in self._finished()),
            n_buckets or shuffle_partitions(spark),
        )

    def runs(self) -> list[IndexRun]:
        """Return the runs that have not been compacted into another run, oldest first."""
        active_runs = []
        for run in sorted(self._finished(), key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def obsolete(self) -> list[str]:
        """Return the folders of runs superseded by compaction.

        They can be deleted, along with their commit markers, once their batches will no longer be retried.
        """
        return sorted(
            (self._location / run.name).path
            for run in set(self._finished()) - set(self.runs())
        )

    def deduplicate(
        self, docs: DataFrame, batch: int, min_chars: int = MIN_KEY_CHARS
    ) -> DataFrame:
        """Deduplicate one batch like :func:`drop_repeated_lines`, also dropping lines seen in any earlier batch."""
        docs = deduplicate_by_key(docs.select("doc_id", "text"))
        with ScratchSpace(self._spark) as scratch:
            lines = scratch.stage(_hash_lines(docs, min_chars))
            return _keep_owned_lines(docs, lines, self.add(lines, batch))

    def add(self, lines: DataFrame, batch: int) -> DataFrame:
        """Store and return the hashes in ``lines`` that are not yet indexed, each with its smallest ``doc_id``.

        Batch numbers must be non-negative and increasing. Replaying a batch, e.g. after a failure, is idempotent and
        returns its original result.
        """
        batch_run = IndexRun(0, batch, batch, self._n_buckets)
        runs = self.runs()
        if batch_run not in self._finished():
            if batch <= max((run.last for run in runs), default=-1):
                raise ValueError(f"batch {batch} comes out of order")
            new_hashes = lines.groupBy(*_HASH_COLUMNS).agg(
                F.min("doc_id").alias("doc_id")
            )
            if self._n_buckets != shuffle_partitions(self._spark):
                new_hashes = new_hashes.repartition(self._n_buckets, *_HASH_COLUMNS)
            for run in runs:
                new_hashes = new_hashes.join(
                    self.read(run).hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            self._write(new_hashes, batch_run)
        self._compact()
        return self.read(batch_run)

    def read(self, run: IndexRun) -> DataFrame:
        """Read a run as a table so that the optimizer can use its bucketing."""
        with self._as_table(run) as table_name:
            return self._spark.table(table_name)

    def _compact(self) -> None:
        runs = self.runs()
        for level in sorted({run.level for run in runs}):
            if (
                len(level_runs := [run for run in runs if run.level == level])
                >= self._fanout
            ):
                merged = reduce(
                    DataFrame.unionByName, map(self.read, level_runs)
                ).repartition(self._n_buckets, *_HASH_COLUMNS)
                self._write(
                    merged,
                    IndexRun(
                        level + 1,
                        level_runs[0].first,
                        level_runs[-1].last,
                        self._n_buckets,
                    ),
                )
                self._compact()
                break

    def _finished(self) -> list[IndexRun]:
        pattern = re.compile(
            _RUN_NAME_TEMPLATE.replace("{}", r"(\d+)") + re.escape(_COMMIT_MARKER)
        )
        return [
            IndexRun(*map(int, match.groups()))
            for match in map(pattern.fullmatch, self._location.names())
            if match
        ]

    def _write(self, hashes: DataFrame, run: IndexRun) -> None:
        """Write and commit a run. Appending is safe: files left by a failed attempt hold a subset of the same rows."""
        with self._as_table(run) as table_name:
            hashes.select(*_HASH_COLUMNS, "doc_id").write.insertInto(table_name)
        (self._location / f"{run.name}{_COMMIT_MARKER}").touch()

    @contextmanager
    def _as_table(self, run: IndexRun) -> Iterator[str]:
        """Temporarily register a run as an external table and yield the table name.

        Spark reads bucketing metadata only from its catalog. Dropping the external table leaves the files in place.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        layout = f"USING parquet CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.n_buckets} BUCKETS"
        ddl = f"CREATE TABLE {table_name} (high long, low long, doc_id long) {layout} LOCATION {{folder}}"
        self._spark.sql(ddl, folder=(self._location / run.name).made())
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``doc_id``, ``line_no`` and hash of each line whose key has at least ``min_chars`` characters."""
    lines = docs.dropna(subset="doc_id").select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    stripped = btrim("line", lit(_WHITESPACE))
    keyed_lines = lines.filter(length(stripped) >= min_chars).withColumn(
        "key", ascii_lower(stripped)
    )
    hash_cols = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    return keyed_lines.select(col("doc_id").cast("long"), "line_no", *hash_cols)


def _keep_owned_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    """Rebuild each text without the lines it does not own. Having ``doc_id`` in the join key avoids hot-key skew."""
    duplicates = lines.join(owners, [*_HASH_COLUMNS, "doc_id"], "left_anti")
    dropped = broadcast_if_small(
        duplicates.groupBy("doc_id").agg(collect_list("line_no").alias("dropped"))
    )
    split_docs = docs.join(dropped, "doc_id", "left").withColumn(
        "lines", split(text_or_empty(), "\n")
    )
    n_lines = size("lines")
    retained_lines = transform(
        array_except(sequence(lit(0), n_lines - 1), "dropped"),
        lambda i: col("lines")[i],
    )
    return split_docs.select(
        "doc_id",
        coalesce(array_join(retained_lines, "\n"), text_or_empty()).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, n_batches: int = N_BATCHES
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased.
    Lines whose key has at least ``min_chars`` characters are kept only in the smallest ``doc_id`` containing that key,
    which keeps all its occurrences. The corpus is processed through a new index in ``n_batches`` id ranges; the batch
    count limits shuffle size and does not affect the result.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with a null id neither own
    nor lose lines. Rows with the same id are deduplicated; see :func:`readingpacks.llm.rows.deduplicate_by_key`. Empty
    input returns an empty DataFrame. Long texts are split in full, at a cost linear in their line count.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.stage(_hash_lines(docs, min_chars))
        quantiles = [i / n_batches for i in range(n_batches)]
        boundaries = sorted(
            set(lines.agg(percentile_approx("doc_id", quantiles)).first()[0] or ())
        )[1:]
        is_below = [
            lit(False),
            *(col("doc_id") < boundary for boundary in boundaries),
            lit(True),
        ]
        index = LineIndex(docs.sparkSession, scratch.folder())
        owners = [
            index.add(lines.filter(~low & high), batch)
            for batch, (low, high) in enumerate(pairwise(is_below))
        ]
        return _keep_owned_lines(docs, lines, reduce(DataFrame.unionByName, owners))
