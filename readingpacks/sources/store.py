"""Versioned storage with atomic writes, so an interrupted run never exposes partial output.

Every write goes to a new numbered folder and is then committed with an empty marker file. Nothing is overwritten
or deleted, so readers keep a consistent snapshot while the next version is being written. Each output supports
one writer at a time. :meth:`VersionedTable.obsolete` lists superseded and uncommitted folders.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from readingpacks.scale.lineage import checkpoint, empty_dataframe
from readingpacks.sources.filesystem import Location
from readingpacks.sources.quarantine import REJECTION_COLUMN, get_rejected_records
from readingpacks.sources.schemas import LINEAGE_COLUMNS, STORED_SCHEMAS

MIN_PARTS_TO_COMPACT = 8
MAX_PARTS = 256

_FULL, _PART, _MARKER = "full", "part", ".done"
ROWS = "quarantined=false"
_QUARANTINE = "quarantined=true"
_REJECTION_DDL = f"{REJECTION_COLUMN} struct<{STORED_SCHEMAS['rejected_records']}>"

MergeFunction = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """Numbered version folders: full snapshots (``00000003-full``) and incremental parts (``00000004-part``)."""

    def __init__(self, location: Location) -> None:
        self.location = location

    def _finished(self) -> list[str]:
        return [
            name.removesuffix(_MARKER)
            for name in self.location.names()
            if name.endswith(_MARKER)
        ]

    def current(self) -> list[Location]:
        """Return the latest committed full snapshot and the parts committed after it."""
        committed_names = self._finished()
        start = max(
            (
                index
                for index, name in enumerate(committed_names)
                if name.split("-")[1] == _FULL
            ),
            default=0,
        )
        return [self.location / name for name in committed_names[start:]]

    def obsolete(self) -> list[str]:
        """List superseded and uncommitted folders, which are safe to delete while no job is using this output."""
        all_paths = {
            (self.location / name).path
            for name in self.location.names()
            if not name.endswith(_MARKER)
        }
        return sorted(all_paths - {folder.path for folder in self.current()})

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch is already committed, as can happen when a stream restarts."""
        return batch_id is not None and any(
            name.endswith(f"-batch{batch_id}") for name in self._finished()
        )

    @contextmanager
    def writing(self, full: bool, batch_id: int | None = None) -> Iterator[str]:
        """Yield the path of a new version folder and commit it if the block succeeds."""
        version_numbers = [
            int(name[:8]) for name in self.location.names() if name[:8].isdigit()
        ]
        batch_suffix = "" if batch_id is None else f"-batch{batch_id}"
        name = f"{max(version_numbers, default=0) + 1:08d}-{_FULL if full else _PART}{batch_suffix}"
        yield (self.location / name).path
        (self.location / f"{name}{_MARKER}").touch()


class Table:
    """A stored Parquet table with an explicit schema.

    Pass ``merge`` for a keyed table. It reduces any set of rows to one per key, and must give the same result
    whether applied to all rows at once or incrementally. ``sort_by`` names the column each file is sorted by, so
    that filters on it can skip most Parquet pages.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        merge: MergeFunction | None = None,
        sort_by: str | None = None,
    ) -> None:
        self.versions = VersionedTable(location)
        self._spark = location.spark
        self._schema = schema
        self._merge = merge
        self._order = [sort_by] if sort_by else []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later writes do not affect. It is empty if the table is missing."""
        folders = self.versions.current()
        df = self._scan(folders, ROWS, self._schema)
        return self._merge(df) if self._merge and len(folders) > 1 else df

    def unmerged(self) -> DataFrame:
        """Return the stored rows, including superseded ones. Unlike :meth:`read`, this never requires a shuffle."""
        return self._scan(self.versions.current(), ROWS, self._schema)

    def quarantine(self) -> DataFrame:
        """Return the input records that were rejected when the current rows were loaded."""
        return get_rejected_records(
            self._scan(self.versions.current(), _QUARANTINE, _REJECTION_DDL)
        )

    def create_if_missing(
        self, get_initial_rows: Callable[[], DataFrame] | None = None
    ) -> "Table":
        """Create the table if it does not exist, populating it from ``get_initial_rows()`` if given."""
        if self.exists():
            return self
        return self.replace(
            self._merged(get_initial_rows()) if get_initial_rows else self.read()
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Replace the table's contents with ``df``."""
        return self._write(df, True, batch_id)

    def replace_if_different(self, df: DataFrame) -> "Table":
        """Replace the table's contents with ``df``, skipping the write if they are identical."""
        new_df = checkpoint(self._conform(df))
        current_df = self.read()
        return (
            self
            if self.exists()
            and new_df.exceptAll(current_df)
            .union(current_df.exceptAll(new_df))
            .isEmpty()
            else self.replace(new_df)
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Append ``df`` to the table."""
        return self._write(df, False, batch_id)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Upsert ``df`` into the table, at a cost proportional to its size rather than the table's.

        Changes are written as separate parts and merged on read. The table is compacted once they outgrow the base.
        """
        self.append(self._merged(df), batch_id)
        base, *parts = self.versions.current()
        size_threshold_reached = (
            len(parts) >= MIN_PARTS_TO_COMPACT
            and sum(part.n_bytes() for part in parts) >= base.n_bytes()
        )
        return (
            self.compact() if size_threshold_reached or len(parts) > MAX_PARTS else self
        )

    def compact(self) -> "Table":
        """Compact multiple parts into one equivalent version that needs no merge on read."""
        if len(self.versions.current()) > 1:
            self._rewrite()
        return self

    def _rewrite(self) -> None:
        """Rewrite the table, range-partitioning it by the sort column if it is sorted and has no key."""
        df = self.read()
        self._replace_rows(
            df.repartitionByRange(*self._order)
            if self._order and not self._merge
            else df
        )

    def _replace_rows(self, df: DataFrame) -> None:
        """Replace the table's contents like :meth:`replace`, but preserve quarantined records."""
        folders_with_quarantine = [
            folder
            for folder in self.versions.current()
            if (folder / _QUARANTINE).exists()
        ]
        with self.versions.writing(full=True) as folder:
            self._in_order(self._conform(df)).write.parquet(f"{folder}/{ROWS}")
            if folders_with_quarantine:
                self._scan(
                    folders_with_quarantine, _QUARANTINE, _REJECTION_DDL
                ).write.parquet(f"{folder}/{_QUARANTINE}")

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._order) if self._order else df

    def _scan(self, folders: list[Location], partition: str, schema: str) -> DataFrame:
        partition_dirs = (folder / partition for folder in folders)
        paths = [
            partition_dir.path
            for partition_dir in partition_dirs
            if partition_dir.exists()
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self._spark, schema)
        )

    def _conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast and order columns to match the schema. Only lineage columns may be missing; they default to null."""
        missing_columns = LINEAGE_COLUMNS.difference(df.columns)
        cast_exprs = (
            f"CAST({'NULL' if field.name in missing_columns else field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(self._schema)
        )
        return df.selectExpr(*cast_exprs, *extra_columns)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(self._conform(df)) if self._merge else df

    def _write(self, df: DataFrame, full: bool, batch_id: int | None) -> "Table":
        if self.versions.has_batch(batch_id):
            # The batch is already committed, but it must still be evaluated for the streaming state to advance.
            df.write.format("noop").mode("append").save()
            return self
        with self.versions.writing(full, batch_id) as folder:
            if REJECTION_COLUMN in df.columns:
                flagged_df = self._conform(df, REJECTION_COLUMN).withColumn(
                    "quarantined", col(REJECTION_COLUMN).isNotNull()
                )
                sorted_df = flagged_df.sortWithinPartitions("quarantined", *self._order)
                sorted_df.write.partitionBy("quarantined").parquet(folder)
            else:
                self._in_order(self._conform(df)).write.parquet(f"{folder}/{ROWS}")
        return self


class CsvExport:
    """A UTF-8 CSV export with a header, for external tools. Null is an empty field; an empty string is ``""``."""

    def __init__(self, location: Location) -> None:
        self.versions = VersionedTable(location)

    def replace(self, df: DataFrame) -> None:
        """Replace the current export with ``df``."""
        with self.versions.writing(full=True) as folder:
            df.write.csv(
                folder,
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the current export."""
        folder = self.versions.current()[0]
        # With Spark's default null marker, a quoted empty field would be read as null too.
        return folder.spark.read.csv(
            folder.path,
            schema,
            header=True,
            escape='"',
            multiLine=True,
            nullValue="\uffff",
        )
