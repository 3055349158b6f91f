"""Resolve a job's input tables and output locations."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from readingpacks.operators import standing
from readingpacks.operators.geography import Registers
from readingpacks.operators.merging import EXPORT_ORDER, newest_reports
from readingpacks.operators.stock import (
    IndexedCandidatePool,
    ScannedCandidatePool,
    CandidatePool,
)
from readingpacks.rules import DrawRules
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.lineage import new_temp_path, empty_dataframe
from readingpacks.sources import deliveries
from readingpacks.sources.corpus import Corpus
from readingpacks.sources.filesystem import Location
from readingpacks.sources.ledger import Ledger
from readingpacks.sources.postcode_index import PostcodeIndex
from readingpacks.sources.schemas import INPUT_SCHEMAS, STORED_SCHEMAS
from readingpacks.sources.store import CsvExport, MergeFunction, Table, VersionedTable

Folders = str | PathLike | Sequence[str | PathLike]

# Spark does not split a scan into partitions smaller than this.
MIN_BYTES_PER_CORE = 4 << 20
MAX_BYTES_PER_BATCH = 256 << 30

_INITIALLY_EMPTY_TABLES = ("meeting_docs",)
_MERGE_RULES = {"meeting_docs": newest_reports}
_SORT_COLUMNS = {
    "current_keys": "reference",
    "arrived_answers": "reference",
    "arrived_tags": "reference",
    "author_visits": "day",
}
_RANK_SOURCE_TABLES = (
    "contributions",
    "recipients",
    "district_communes",
    "postal_communes",
)
# Derived tables, which serve only as caches, mapped to their source tables.
_TABLE_DEPENDENCIES = {
    "ranks": _RANK_SOURCE_TABLES,
    "recipient_authors": _RANK_SOURCE_TABLES,
    "current_keys": ("contributions",),
}


class Database:
    """An output directory. ``root`` defaults to a new path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | PathLike | None = None) -> None:
        self.location = Location(spark, root or new_temp_path(spark))
        self.corpus = Corpus(self.location / "contributions")
        self.ledger = Ledger(self.location / "ledger")
        self.postcode_index = PostcodeIndex(self.location / "postcode_index")

    def table(self, name: str, merge_func: MergeFunction | None = None) -> Table:
        """Return one of the tables defined in :data:`readingpacks.sources.schemas.STORED_SCHEMAS`."""
        if name == "ledger":
            return self.ledger
        if name == "contributions":
            return self.corpus
        return Table(
            self.location / name,
            STORED_SCHEMAS[name],
            merge_func or _MERGE_RULES.get(name),
            _SORT_COLUMNS.get(name),
        )

    def export(self, name: str) -> CsvExport:
        """Return the CSV export at ``csv/<name>``."""
        return CsvExport(self.location / f"csv/{name}")

    def store_and_export(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and its CSV export, and return the stored rows."""
        stored_df = self.table(name).replace(df).read()
        self.export(name).replace(stored_df)
        return stored_df


class Catalog:
    """Resolves input tables across one or more directories, using the first directory that contains the table.

    A table is either a versioned table stored by a job, or plain Parquet named ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, folders: Folders) -> None:
        self.spark = spark
        self.folders = (
            [folders] if isinstance(folders, (str, PathLike)) else list(folders)
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_origins(name)
        return df.drop(*EXPORT_ORDER) if name == "contributions" else df

    def with_origins(self, name: str) -> DataFrame:
        """Read all columns of a table. For stored tables, these include each row's source export or page."""
        match self._source(name):
            case Table() as stored_table:
                return stored_table.read()
            case Location() as parquet_location:
                return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                    parquet_location.path
                )
        if name in _INITIALLY_EMPTY_TABLES:
            return empty_dataframe(self.spark, INPUT_SCHEMAS[name])
        raise self._missing(name)

    def or_empty(self, name: str) -> DataFrame:
        """Read an optional input table, returning an empty DataFrame if it is missing."""
        return (
            empty_dataframe(self.spark, INPUT_SCHEMAS[name])
            if self._source(name) is None
            else self[name]
        )

    def all_versions(self) -> DataFrame:
        """Return every stored version of the contributions, for jobs that select the current ones themselves.

        Unlike reading the merged table, this avoids shuffling text and allows predicate pushdown.
        """
        source = self._source("contributions")
        return source.unmerged() if isinstance(source, Table) else self["contributions"]

    def version_keys(self) -> DataFrame:
        """Return a lookup of ``reference``, ``postcode`` and ``load_no`` covering at least the current versions."""
        current_keys_df = self.derived("current_keys")
        return (
            self.all_versions().select("reference", "postcode", "load_no")
            if current_keys_df is None
            else current_keys_df
        )

    def csv_files(self) -> DataFrame:
        """Return the ``csv_files`` table, falling back to a listing of delivered files to be read in place."""
        if self._source("csv_files") is None:
            for folder in self.folders:
                if (
                    listing_df := deliveries.csv_files(
                        Location(self.spark, folder), in_place=True
                    )
                ) is not None:
                    return listing_df
        return self.spread("csv_files")

    def after(self, database: Database) -> list[str | PathLike]:
        """Return a search path in which ``database`` takes precedence over this catalog's directories."""
        return [database.location.path, *self.folders]

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning it if its scan is too small to use all cores."""
        df = self[name]
        cores = self.spark.sparkContext.defaultParallelism
        n_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        return (
            df.repartition(cores, df.columns[0])
            if n_bytes < cores * MIN_BYTES_PER_CORE
            else df
        )

    def stream(self, name: str) -> DataFrame:
        """Read a plain Parquet table as a stream, in micro-batches of at most ``MAX_BYTES_PER_BATCH``."""
        for folder in self.folders:
            location = Location(self.spark, folder)
            if (location / f"{name}.parquet").exists():
                reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
                    "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
                )
                # Never skip files because of their age. The glob lets the table be a single file or a directory.
                return reader.option("maxFileAge", "36500d").parquet(
                    f"{location.path}/{{{name}.parquet}}"
                )
        if self._source(name) is not None:
            raise ValueError(
                f"{name!r} is a stored table, which cannot be streamed: replacing or compacting it would deliver its "
                f"rows again. Let new files arrive in {name}.parquet/ instead."
            )
        raise self._missing(name)

    def registers(self) -> Registers:
        """Return the three lookup tables that map a postcode to a representative."""
        return Registers(
            self["recipients"], self["district_communes"], self["postal_communes"]
        )

    def stored_ledger(self) -> Ledger | None:
        """Return the ledger, or None if it is missing or is plain Parquet, which does not track withdrawals."""
        source = self._source("ledger")
        return source if isinstance(source, Ledger) else None

    def standing(self) -> DataFrame | None:
        """Return all requests and notices applied to the ledger or the postcode index, or None if there are none."""
        ledger = self.stored_ledger()
        index_status_source = self._source("standing")
        return standing.merged(
            ledger and ledger.standing(),
            (
                index_status_source.read()
                if isinstance(index_status_source, Table)
                else None
            ),
        )

    def withdrawn(self) -> DataFrame | None:
        """Return the references that are withdrawn according to :meth:`standing`."""
        return standing.withdrawn(self.standing())

    def on_offer(self, contributions: DataFrame | None = None) -> DataFrame:
        """Exclude withdrawn rows from ``contributions`` (default: all versions). All candidate pools build on this."""
        df = self.all_versions() if contributions is None else contributions
        withdrawn_df = self.withdrawn()
        return (
            df
            if withdrawn_df is None
            else checkpoint_and_measure(withdrawn_df).exclude(df, "reference")
        )

    def stock(
        self, rules: DrawRules, status_changes_df: DataFrame | None = None
    ) -> CandidatePool:
        """Return the candidate pool for sampling, taking any pending status changes into account."""
        withdrawn_df = standing.withdrawn(
            standing.merged(self.standing(), status_changes_df)
        )
        index = self.postcode_index(rules)
        if index is None or (
            status_changes_df is not None
            and not status_changes_df.filter(~standing.is_withdrawn()).isEmpty()
        ):
            return ScannedCandidatePool(
                self.all_versions(), rules.max_chars, withdrawn_df
            )
        return IndexedCandidatePool(index, self.version_keys(), withdrawn_df)

    def heard_postcodes(self, rules: DrawRules) -> DataFrame:
        """Return each distinct ``postcode`` with an author, using the index's precomputed table if available."""
        if self.postcode_index(rules) is not None:
            return self["heard_postcodes"]
        return (
            self["contributions"]
            .dropna(subset="author_id")
            .select("postcode")
            .distinct()
        )

    def vouch_for(self, ranks: Table) -> None:
        """Write a marker recording that the newly stored ``ranks`` were computed from the current source versions."""
        if (marker := self._receipt(ranks.versions, _RANK_SOURCE_TABLES)) is not None:
            marker.touch()

    def ranks(self) -> DataFrame | None:
        """Return the stored ranks, or None unless they are up to date with their source tables."""
        return self.derived("ranks")

    def derived(self, name: str) -> DataFrame | None:
        """Return a derived table, or None unless it is up to date with its source tables."""
        table = self._source(name)
        marker = (
            self._receipt(table.versions, _TABLE_DEPENDENCIES[name])
            if isinstance(table, Table)
            else None
        )
        return table.read() if marker is not None and marker.exists() else None

    def derive(
        self, database: Database, name: str, build_df: Callable[[], DataFrame]
    ) -> None:
        """Materialize ``build_df()`` as a derived table.

        Skipped if the table is up to date, or if a source is plain Parquet, since the result would never be used.
        """
        sources = _TABLE_DEPENDENCIES[name]
        if self.derived(name) is None and all(
            isinstance(self._source(source), Table) for source in sources
        ):
            self._receipt(
                database.table(name).replace(build_df()).versions, sources
            ).touch()

    def vouch_for_index(self, index: PostcodeIndex, rules: DrawRules) -> None:
        """Write a marker recording that ``index`` is up to date with the current corpus."""
        if (
            marker := self._index_receipt(index, rules)
        ) is not None and not marker.exists():
            marker.touch()

    def postcode_index(self, rules: DrawRules) -> PostcodeIndex | None:
        """Return the first index on the search path, if it matches the current corpus and the size limit."""
        indexes = (
            Database(self.spark, folder).postcode_index for folder in self.folders
        )
        index = next(filter(PostcodeIndex.exists, indexes), None)
        marker = index and self._index_receipt(index, rules)
        return index if marker is not None and marker.exists() else None

    @contextmanager
    def keeping_derived(self, database: Database, rules: DrawRules) -> Iterator[None]:
        """Keep the database's derived tables valid across a block that rewrites tables without changing their rows."""
        up_to_date = [
            name
            for name, marker in self._receipts(database, rules).items()
            if marker and marker.exists()
        ]
        yield
        for name, marker in self._receipts(database, rules).items():
            if name in up_to_date and not marker.exists():
                marker.touch()

    def _receipts(
        self, database: Database, rules: DrawRules
    ) -> dict[str, Location | None]:
        index = database.postcode_index
        stored_names = (
            name for name in _TABLE_DEPENDENCIES if database.table(name).exists()
        )
        markers = {
            name: self._receipt(
                database.table(name).versions, _TABLE_DEPENDENCIES[name]
            )
            for name in stored_names
        }
        return markers | {
            "postcode_index": (
                self._index_receipt(index, rules) if index.exists() else None
            )
        }

    def _index_receipt(self, index: PostcodeIndex, rules: DrawRules) -> Location | None:
        """Return the location of the index's freshness marker.

        Reinstatements invalidate the index: sampling can exclude later withdrawals, but cannot add reinstated rows.
        """
        ledger = self.stored_ledger()
        reinstatements = (
            [part.path for part in ledger.reinstating_parts()] if ledger else []
        )
        return self._receipt(
            index.versions, ["contributions"], str(rules.max_chars), *reinstatements
        )

    def _receipt(
        self,
        derived_table: VersionedTable,
        tables: Sequence[str],
        *extra_hash_inputs: str,
    ) -> Location | None:
        """Return the location of the freshness marker for the current source versions.

        Returns None unless all sources are stored tables. Plain Parquet is unversioned and may have changed in place.
        """
        sources = [self._source(name) for name in tables]
        if not all(isinstance(source, Table) for source in sources):
            return None
        versions = [
            version.path for source in sources for version in source.versions.current()
        ]
        digest = sha256("\n".join([*versions, *extra_hash_inputs]).encode()).hexdigest()
        return derived_table.current()[-1] / f"from-{digest}"

    def _source(self, name: str) -> Table | Location | None:
        for folder in self.folders:
            database = Database(self.spark, folder)
            for source in (database.table(name), database.location / f"{name}.parquet"):
                if source.exists():
                    return source
        return None

    def _missing(self, name: str) -> FileNotFoundError:
        return FileNotFoundError(
            f"no table {name!r} in {', '.join(map(str, self.folders))}"
        )
