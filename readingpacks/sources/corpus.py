"""The contributions table, laid out so that one pack's texts can be read without a full scan."""

from readingpacks.operators.merging import EXPORT_ORDER, newest_contributions
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.sources.filesystem import Location
from readingpacks.sources.schemas import STORED_SCHEMAS
from readingpacks.sources.store import Table

_MERGED = "merged"


class Corpus(Table):
    """Stored contributions: every version of every form after a load, one row per reference after the first merge.

    Texts are looked up by their unique ``load_no``. Each file is sorted by it, and compaction range-partitions on it.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(
            location,
            STORED_SCHEMAS["contributions"],
            newest_contributions,
            sort_by="load_no",
        )

    def is_merged(self) -> bool:
        """Return whether :meth:`read` is guaranteed to return one row per reference."""
        version_dirs = self.versions.current()
        return len(version_dirs) > 1 or any(
            (version_dir / _MERGED).exists() for version_dir in version_dirs
        )

    def _rewrite(self) -> None:
        """Rewrite the table without superseded versions.

        Deduplication uses only the key columns, so only the retained texts are shuffled, and only once.
        """
        versions_df = self.unmerged()
        keys_df = versions_df.select("reference", "load_no", *EXPORT_ORDER)
        superseded = checkpoint_and_measure(
            keys_df.join(newest_contributions(keys_df), "load_no", "left_anti").select(
                "load_no"
            )
        )
        self._replace_rows(
            superseded.exclude(versions_df, "load_no").repartitionByRange("load_no")
        )
        (self.versions.current()[0] / _MERGED).touch()
