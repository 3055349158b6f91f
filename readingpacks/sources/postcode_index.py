"""An index of contribution keys eligible for sampling, partitioned by postcode prefix to avoid full scans."""

import re
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_substr

from readingpacks.scale.lineage import empty_dataframe
from readingpacks.sources.filesystem import Location
from readingpacks.sources.store import VersionedTable

ENTRY_SCHEMA = "reference string, theme string, postcode string, load_no bigint, payload_chars bigint"
MAX_PUSHDOWN_CODES = 64
MAX_PARTS = 16

_ZONE_PATTERN, _OTHER_ZONE = "^[0-9]{2}", "other"


def _postcode_zone() -> Column:
    digits = regexp_substr("postcode", lit(_ZONE_PATTERN))
    return coalesce(digits, lit(_OTHER_ZONE)).alias("zone")


class PostcodeIndex:
    """An index with one entry per eligible contribution, excluding its text.

    Entries are partitioned by *zone*: the first two digits of the postcode, or ``other``. This caps the partition count
    at 101 even with dirty postcodes. Files are sorted by postcode and theme, and a large zone spans multiple files.
    An update writes only the changed zones, and each zone is read from the latest version that contains it.
    """

    def __init__(self, location: Location) -> None:
        self.versions = VersionedTable(location)

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        """Return a snapshot of all entries. Later updates do not affect the returned DataFrame."""
        return self._scan(self._folders().values())

    def starting_with(self, prefixes: Collection[str]) -> DataFrame:
        """Return entries matching these postcodes or department codes, possibly with others from the same zones.

        Other partitions are pruned before file listing. For up to ``MAX_PUSHDOWN_CODES`` prefixes, predicate pushdown
        also skips Parquet pages with no matches.
        """
        zones = {
            prefix[:2] if re.match(_ZONE_PATTERN, prefix) else _OTHER_ZONE
            for prefix in prefixes
        }
        entries = self._scan(
            [folder for zone, folder in self._folders().items() if zone in zones]
        )
        if not 0 < len(prefixes) <= MAX_PUSHDOWN_CODES:
            return entries
        return entries.filter(
            reduce(
                or_, (col("postcode").startswith(prefix) for prefix in sorted(prefixes))
            )
        )

    def update(self, entries: DataFrame) -> None:
        """Replace the index with ``entries``, skipping the write if nothing changed. ``entries`` is evaluated twice."""
        existing = self.read()
        entries = entries.select(*existing.columns)
        signed_entries = entries.withColumn("side", lit(1)).union(
            existing.withColumn("side", lit(-1))
        )
        diff = (
            signed_entries.groupBy(*existing.columns)
            .agg(F.sum("side").alias("side"))
            .filter("side != 0")
        )
        changed_zones = (
            [zone for (zone,) in diff.select(_postcode_zone()).distinct().collect()]
            if self.exists()
            else None
        )
        if changed_zones == []:
            return
        is_full = (
            changed_zones is None
            or len(self.versions.current()) > MAX_PARTS
            or set(changed_zones) >= set(self._folders())
        )
        with_zone = entries.select("*", _postcode_zone())
        with self.versions.writing(is_full) as folder:
            output_df = (
                with_zone
                if is_full
                else with_zone.filter(col("zone").isin(changed_zones))
            ).hint("rebalance", "zone")
            output_df.sortWithinPartitions(
                "zone", "postcode", "theme"
            ).write.partitionBy("zone").parquet(folder)
            # A zone that is now empty still needs a partition directory to supersede the previous version.
            for zone in changed_zones or ():
                Location(existing.sparkSession, f"{folder}/zone={zone}").made()

    def _folders(self) -> dict[str, Location]:
        return {
            name.removeprefix("zone="): version / name
            for version in self.versions.current()
            for name in version.names()
            if name.startswith("zone=")
        }

    def _scan(self, folders: Collection[Location]) -> DataFrame:
        spark = self.versions.location.spark
        paths = [folder.path for folder in folders]
        return (
            spark.read.schema(ENTRY_SCHEMA).parquet(*paths)
            if paths
            else empty_dataframe(spark, ENTRY_SCHEMA)
        )
