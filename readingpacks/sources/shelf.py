"""Pack storage: one gzipped document per target, plus a manifest table of finished packs."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    pmod,
    regexp_extract,
    row_number,
    substring_index,
    xxhash64,
)

from readingpacks.functions.names import build_folder_name
from readingpacks.scale.joins import MeasuredFrame, checkpoint_and_measure
from readingpacks.scale.lineage import empty_dataframe, stage_to_parquet
from readingpacks.scale.ranking import first_per_group
from readingpacks.sources.catalog import Database
from readingpacks.sources.ledger import Ledger
from readingpacks.sources.store import VersionedTable

PACKS_PER_INSTALMENT = 50_000
PACKS_PER_TASK = 100

# Gzip has its own checksum. On a mounted file system, Hadoop's checksum would create an extra file for every pack.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each target.

    Folder names start with the instalment number. A record with a null quota is a tombstone for its folder.
    """
    return first_per_group(
        records, ["target_id"], [desc("folder"), asc_nulls_first("quota")]
    )


def _extract_folder() -> Column:
    return regexp_extract("location", "/(.*)/", 1).alias("folder")


class PackStore:
    """Stores documents in ``packs/<instalment>/pack=<name>/``, indexed by the ``finished_packs`` manifest.

    The manifest maps targets to folders. It is written last and documents are only served through it, so partial
    output from an interrupted run is never served, and the next run replaces it with a new document. A target's latest
    record supersedes its earlier ones, which are kept as history. A pack is invalidated if it contains an assignment
    removed from ``ledger`` (by default the database's own), even if that contribution has since been reinstated.
    """

    def __init__(self, database: Database, ledger: Ledger | None = None) -> None:
        self.instalments = VersionedTable(database.location / "packs")
        self._finished = database.table("finished_packs", _get_latest_records)
        self._removed = (ledger or database.ledger).removed()

    def is_empty(self) -> bool:
        """Return True if no pack has ever been finished."""
        return not self._finished.exists()

    def finished(self) -> DataFrame:
        """Return the ``target_id``, ``folder``, ``quota``, reading time and ``contents`` of every finished pack."""
        packs = self._finished.read().dropna(subset="quota")
        if (invalidated_df := self._spoiled(packs)) is not None:
            packs = packs.join(invalidated_df, "folder", "left_anti").select(
                *packs.columns
            )
        return packs.withColumn(
            "folder", concat(lit(self.instalments.location.path), "folder")
        )

    def retire(self, targets: DataFrame) -> None:
        """Write tombstones for these targets' packs so they are no longer treated as finished."""
        packs = (
            self._finished.read()
            .dropna(subset="quota")
            .join(targets, "target_id", "left_semi")
        )
        if (
            tombstones := checkpoint_and_measure(
                packs.withColumn("quota", lit(None).cast("int"))
            )
        ).n_rows:
            self._finished.append(tombstones.rows)

    def editions(self) -> DataFrame:
        """Return the pack history: ``target_id``, ``edition`` (1-based), ``folder`` and ``references``.

        ``is_reissued`` is true if the next edition has the same references, and ``is_spoiled`` if one was removed.
        """
        packs = self._finished.unmerged().dropna(subset="quota")
        if (invalidated_df := self._spoiled(packs)) is None:
            invalidated_df = empty_dataframe(packs.sparkSession, "folder string")
        target_window = Window.partitionBy("target_id").orderBy("folder")
        references = col("contents.reference")
        return packs.join(
            invalidated_df.withColumn("is_spoiled", lit(True)), "folder", "left"
        ).select(
            "target_id",
            row_number().over(target_window).alias("edition"),
            substring_index("folder", "/", -2).alias("folder"),
            references.alias("references"),
            lead(references)
            .over(target_window)
            .eqNullSafe(references)
            .alias("is_reissued"),
            isnotnull("is_spoiled").alias("is_spoiled"),
        )

    def files(self) -> DataFrame:
        """Return the database-relative ``location`` and ``content`` of every document, including superseded ones."""
        return self._listing().select("location", "content")

    def unserved(self) -> DataFrame:
        """Return the ``location``, ``folder`` and ``n_bytes`` of every file on disk that is not a finished pack.

        No files are opened.
        """
        files = self._listing(*self.instalments.obsolete())
        files = files.select(
            "location", _extract_folder(), col("length").alias("n_bytes")
        )
        return files.join(self._folders_served(), "folder", "left_anti")

    def served(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to finished packs by ``location``, adding ``target_id`` and ``instalment``."""
        matched_df = files.select("*", _extract_folder()).join(
            self._folders_served(), "folder"
        )
        return matched_df.withColumn(
            "instalment", substring_index("folder", "-", 1).cast("long")
        ).drop("folder")

    def put(self, sections: DataFrame, records: MeasuredFrame) -> None:
        """Write the documents built from ``sections``, then append their ``records`` to ``finished_packs``.

        Large writes are split into instalments, so an interruption only loses the one in progress.
        """
        pack_names = records.rows.select(
            "target_id", build_folder_name(col("target_id")).alias("pack")
        )
        sections = sections.join(records.for_join(pack_names), "target_id")
        n_instalments = ceil(records.n_rows / PACKS_PER_INSTALMENT)
        # Task duration depends on the number of files written, which adaptive query execution does not account for.
        n_packs = min(records.n_rows, PACKS_PER_INSTALMENT)
        parallelism = pack_names.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(ceil(n_packs / PACKS_PER_TASK), min(n_packs, parallelism), 1)
        if n_instalments <= 1:
            self._put_instalment(sections, records.rows, n_tasks)
            return
        instalment_expr = pmod(xxhash64("target_id"), lit(n_instalments))
        staged_df = stage_to_parquet(
            sections.withColumn("instalment", instalment_expr).hint(
                "rebalance", "instalment"
            ),
            "instalment",
        )
        for instalment_no in range(n_instalments):
            instalment_df = staged_df.filter(col("instalment") == instalment_no)
            self._put_instalment(
                instalment_df,
                records.rows.filter(instalment_expr == instalment_no),
                n_tasks,
            )

    def _spoiled(self, packs: DataFrame) -> DataFrame | None:
        """Return the ``folder`` of each pack written before the latest removal of one of its references."""
        if self._removed is None:
            return None
        pack_references = packs.select(
            "folder", "last_entry", explode("contents.reference").alias("reference")
        )
        predates_removal = coalesce(col("last_entry") <= col("last_removed"), lit(True))
        is_removed = (col("reference") == col("removed")) & predates_removal
        return (
            pack_references.join(self._removed, is_removed, "left_semi")
            .select("folder")
            .distinct()
        )

    def _folders_served(self) -> DataFrame:
        return self.finished().select(
            "target_id", substring_index("folder", "/", -2).alias("folder")
        )

    def _listing(self, *extra_paths: str) -> DataFrame:
        paths = [
            *(folder.path for folder in self.instalments.current() if folder.exists()),
            *extra_paths,
        ]
        spark = self.instalments.location.spark
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = (
            reader.load(paths)
            if paths
            else empty_dataframe(spark, "path string, length long, content binary")
        )
        return files.withColumn("location", substring_index("path", "/", -4))

    def _put_instalment(
        self, sections: DataFrame, records: DataFrame, n_tasks: int
    ) -> None:
        with self.instalments.writing(full=False) as output_path:
            sorted_df = sections.repartition(n_tasks, "target_id").sortWithinPartitions(
                "pack", "chapter", "place"
            )
            writer = sorted_df.select("text", "pack").write.options(
                maxRecordsPerFile=0, **_NO_CHECKSUM_OPTIONS
            )
            writer.partitionBy("pack").text(output_path, compression="gzip")
        # Store paths relative to the pack store root so the output folder can be moved.
        relative_path = output_path.removeprefix(self.instalments.location.path)
        pack_folder = concat(
            lit(f"{relative_path}/pack="), build_folder_name(col("target_id"))
        )
        self._finished.append(records.withColumn("folder", pack_folder))
