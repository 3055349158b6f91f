"""Storage for the ledger and the withdrawals and reinstatements applied to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from readingpacks.operators import standing
from readingpacks.sources.filesystem import Location
from readingpacks.sources.schemas import STORED_SCHEMAS
from readingpacks.sources.store import ROWS, Table

_STANDING = "withdrawn"
_REINSTATED = "reinstated"
_REMOVALS = "removals"
_MAX_ENTRY_NO = 2**63 - 1


class Ledger(Table):
    """An append-only table of entries. A part can soft-delete entries by changing their reference's withdrawal status.

    The same part stores the replacements, so a single marker commits everything atomically. A reinstatement records
    the latest entry number as ``last_removed``: entries up to that number stay hidden, while later draws are visible.

    Each file is sorted by target, so that a query for one reader's entries can skip the rest.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(location, STORED_SCHEMAS["ledger"], sort_by="target_id")

    def read(self) -> DataFrame:
        """Return the entries that have not been removed by a withdrawal."""
        entries = super().read()
        tombstones = self.removed()
        if tombstones is None:
            return entries
        is_removed = (col("reference") == col("removed")) & (
            col("entry_no") <= col("last_removed")
        )
        return entries.join(tombstones, is_removed, "left_anti")

    def targets(self) -> DataFrame:
        """Return the distinct ``target_id`` values across all entries, including removed ones."""
        return super().read().select("target_id").distinct()

    def last_entry(self) -> int:
        """Return the highest entry number assigned in this ledger or the one it was copied from, or 0 if none."""
        entry_numbers = super().read().select("entry_no")
        if (statuses := self.standing()) is not None:
            entry_numbers = entry_numbers.union(statuses.select("last_removed"))
        return entry_numbers.agg(F.max("entry_no")).first()[0] or 0

    def standing(self) -> DataFrame | None:
        """Return the withdrawal status of each reference named in a request or notice, or None if there are none."""
        if not (parts := self._parts_with(_STANDING)):
            return None
        # Legacy ledgers that predate reinstatements store only the withdrawn references.
        return standing.merged(
            self._scan(parts, _STANDING, STORED_SCHEMAS["standing"]).fillna(
                {"is_requested": True}
            )
        )

    def removed(self) -> DataFrame | None:
        """Return each reference ever ``removed``, with its inclusive entry number cutoff, ``last_removed``."""
        if (statuses := self.standing()) is None:
            return None
        last_removed = when(standing.is_withdrawn(), _MAX_ENTRY_NO).otherwise(
            col("last_removed")
        )
        return (
            statuses.select("reference", last_removed)
            .toDF("removed", "last_removed")
            .dropna()
        )

    def removals(self) -> DataFrame:
        """Return the entries withdrawn from each target and their replacements."""
        return self._scan(
            self.versions.current(), _REMOVALS, STORED_SCHEMAS["removals"]
        )

    def reinstating_parts(self) -> list[Location]:
        """Return the parts that made a withdrawn reference eligible for sampling again."""
        return self._parts_with(_REINSTATED)

    def start(self, entries: DataFrame, statuses: DataFrame | None) -> None:
        """Initialize this ledger from another ledger's ``entries`` and withdrawal ``statuses``."""
        self._commit(True, {ROWS: self._conform(entries), _STANDING: statuses})

    def amend(
        self,
        status_updates: DataFrame,
        reinstated: DataFrame | None,
        removals: DataFrame | None,
        replacements: DataFrame | None,
    ) -> None:
        """Commit status updates with the resulting ``reinstated`` references, ``removals`` and ``replacements``."""
        self._commit(
            False,
            {
                _STANDING: status_updates,
                _REINSTATED: reinstated,
                _REMOVALS: removals,
                ROWS: replacements,
            },
        )

    def _rewrite(self) -> None:
        """Compact the ledger, retaining all records, including soft-deleted entries.

        Files are range-partitioned by target, and a large target can span multiple files.
        """
        reinstating_parts = self.reinstating_parts()
        sections = {
            ROWS: self.unmerged().repartitionByRange("target_id", "entry_no"),
            _STANDING: self.standing(),
            _REINSTATED: (
                self._scan(reinstating_parts, _REINSTATED, "reference string")
                if reinstating_parts
                else None
            ),
            _REMOVALS: self.removals(),
        }
        self._commit(True, sections)

    def _parts_with(self, section: str) -> list[Location]:
        return [part for part in self.versions.current() if (part / section).exists()]

    def _commit(self, is_full: bool, sections: dict[str, DataFrame | None]) -> None:
        with self.versions.writing(is_full) as folder:
            for section, df in sections.items():
                if df is not None:
                    output_df = (
                        df.sortWithinPartitions(*self._order) if section == ROWS else df
                    )
                    output_df.write.parquet(f"{folder}/{section}")
