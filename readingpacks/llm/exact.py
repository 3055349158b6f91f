"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame operations only.

The index has a *directory* whose slots are addressed by the leading bits of a text's hash. Slots point to *buckets*,
each covering a hash range. A bucket that exceeds its capacity is split on additional bits, doubling the directory if
needed. Each bucket is processed by a single task, which sorts its range and resolves hash collisions by chaining and
byte comparison. Heavily duplicated texts are salted across *overflow* pages, which are partitioned separately.

An insert rewrites the affected buckets as a new generation, which becomes visible only once it is complete.
"""

from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    least,
    lit,
    log2,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from readingpacks.llm.columns import ascii_lower, text_or_empty
from readingpacks.llm.rows import (
    SkewedKeys,
    estimate_corpus_bytes,
    assign_salt,
    estimate_row_bytes,
)
from readingpacks.scale.concurrency import shuffle_partitions
from readingpacks.scale.joins import (
    MeasuredFrame,
    broadcast_if_small,
    checkpoint_and_measure,
)
from readingpacks.scale.lineage import ScratchSpace, empty_dataframe, stage_to_parquet
from readingpacks.sources.filesystem import Location
from readingpacks.sources.store import VersionedTable

MIN_BUCKET_BYTES = 64 << 10
BUCKET_BYTES = 256 << 20
BUCKETS_PER_TASK = 4
# Only adversarial hash collisions reach this depth. Beyond it, the bucket grows instead of the directory.
MAX_DEPTH = 26

_HASH_BITS = 62
_PAGES_PER_BUCKET = 8
_INCOMING_SCHEMA = "hash long, text string, n_bytes long, doc_id long, n_rows long, is_document boolean"
_ADDRESS_COLUMNS = ["hash", "overflow", "chain"]


def text_hash(text: Column) -> Column:
    """Return the non-negative hash used as the index key for ``text``."""
    return shiftrightunsigned(xxhash64(text), 64 - _HASH_BITS)


class HashDirectory(NamedTuple):
    """Mapping from each ``slot`` of ``depth`` bits to its ``bucket``, ``local_depth`` and ``generation``.

    A bucket id is its hash prefix with a leading 1 bit, so ids remain stable when the directory doubles.
    """

    slots: MeasuredFrame
    depth: int

    @classmethod
    def of(cls, slots: DataFrame, depth: int) -> Self:
        """Build a directory from ``slots``, which must have ``local_depth`` and ``generation`` columns."""
        bucket = expr(f"shiftright(slot + {1 << depth}, {depth} - local_depth)")
        return cls(
            checkpoint_and_measure(
                slots.select(
                    "slot", "local_depth", "generation", bucket.alias("bucket")
                )
            ),
            depth,
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Look up each row's ``hash`` in the directory, adding its bucket, local depth and generation."""
        slot = shiftright("hash", _HASH_BITS - self.depth)
        return (
            df.withColumn("slot", slot)
            .join(self.slots.for_join(), "slot", "left")
            .drop("slot")
        )

    def grown_for(self, hash_loads: DataFrame, capacity: int) -> Self:
        """Split buckets until each has a total ``load`` of at most ``capacity`` or reaches ``MAX_DEPTH``."""
        bucket_loads = (
            self.locate(hash_loads)
            .groupBy("bucket", "local_depth")
            .agg(F.sum("load").alias("load"))
        )
        new_depth = least(
            col("local_depth") + ceil(log2(col("load") / capacity)), lit(MAX_DEPTH)
        )
        splits = bucket_loads.filter(new_depth > col("local_depth")).select(
            "bucket", new_depth.cast("int").alias("new_depth")
        )
        oversized = checkpoint_and_measure(splits, deepest=F.max("new_depth"))
        if not oversized.n_rows:
            return self
        slots = self.slots.rows.join(oversized.for_join(), "bucket", "left")
        slots = slots.withColumn("local_depth", coalesce("new_depth", "local_depth"))
        depth = self.depth
        while depth < oversized.figures["deepest"]:
            slots = slots.withColumn(
                "slot", explode(expr("array(2 * slot, 2 * slot + 1)"))
            )
            depth = depth + 1
        return self.of(slots, depth).grown_for(hash_loads, capacity)


class TextIndex:
    """Persistent index of distinct document texts, stored in ``folder``. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = BUCKET_BYTES
    ) -> None:
        self._spark = spark
        self._versions = VersionedTable(Location(spark, folder))
        self._bucket_bytes = bucket_bytes
        self._page_bytes = max(bucket_bytes // _PAGES_PER_BUCKET, 1)

    def directory(self) -> HashDirectory:
        """Load the directory as of the last committed insert."""
        if not (generations := self._versions.current()):
            return HashDirectory.of(
                self._spark.sql(
                    "SELECT 0L AS slot, 0 AS local_depth, int(NULL) AS generation"
                ),
                0,
            )
        slots = self._spark.read.parquet((generations[-1] / "directory").path)
        return HashDirectory.of(slots, slots.count().bit_length() - 1)

    def obsolete(self) -> list[str]:
        """List the folders that no slot references.

        They can be deleted once their results have been read, but their markers must be kept.
        """
        referenced = _get_referenced_generations(self.directory().slots.rows)
        superseded = self._versions.current()[:-1]
        unreferenced = [
            location.path
            for generation, location in enumerate(superseded)
            if generation not in referenced
        ]
        return sorted([*unreferenced, *self._versions.obsolete()])

    def insert(self, docs: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Insert ``docs`` and return their :func:`find_exact_duplicates` rows, computed over all indexed documents.

        Inserts are idempotent per ``batch_id``: a repeated id adds nothing and returns the original result, so jobs
        can be retried safely.
        """
        if self._versions.has_batch(batch_id):
            (committed,) = (
                location
                for location in self._versions.current()
                if location.path.endswith(f"-batch{batch_id}")
            )
            return _resolve_duplicates(
                self._spark.read.parquet((committed / "records").path)
            )
        texts = docs.select(
            col("doc_id").cast("long"),
            estimate_row_bytes().alias("n_bytes"),
            text_or_empty().alias("text"),
        )
        texts = texts.withColumn("text", ascii_lower(col("text")))
        incoming = texts.withColumns(
            {"hash": text_hash(col("text")), "n_rows": lit(1), "is_document": lit(True)}
        )
        directory = self.directory()
        generation = len(self._versions.current())

        with ScratchSpace(self._spark) as scratch, self._versions.writing(
            full=False, batch_id=batch_id
        ) as folder:
            keys = scratch.stage(incoming.select("hash", "n_bytes"))
            existing = self._entries(
                directory.locate(keys).select("bucket", "generation").distinct()
            )
            n_bytes = F.sum("n_bytes")
            load = least(n_bytes, lit(self._page_bytes))
            duplicate_bytes = n_bytes - F.max("n_bytes")
            by_hash = keys.unionByName(existing.select(*keys.columns)).groupBy("hash")
            hash_loads = scratch.stage(
                by_hash.agg(load.alias("load"), duplicate_bytes.alias("of_copies"))
            )

            directory = directory.grown_for(hash_loads, self._bucket_bytes)
            hot_hashes = SkewedKeys(
                hash_loads.filter("of_copies > 0"),
                ["hash"],
                col("of_copies"),
                self._page_bytes,
            )
            records = _build_index_records(
                hot_hashes.with_n_parts(
                    directory.locate(incoming.unionByName(existing)),
                    "doc_id",
                    "n_pages",
                )
            )
            records.write.parquet(f"{folder}/records")
            rewritten_buckets = (
                directory.locate(hash_loads)
                .select("bucket", lit(generation).alias("rewritten"))
                .distinct()
            )
            slots = directory.slots.rows.join(rewritten_buckets, "bucket", "left")
            slots = slots.select(
                "slot",
                "local_depth",
                coalesce("rewritten", "generation").alias("generation"),
            )
            slots.write.parquet(f"{folder}/directory")
        return _resolve_duplicates(
            self._spark.read.schema(records.schema).parquet(f"{folder}/records")
        )

    def _entries(self, buckets: DataFrame) -> DataFrame:
        """Read the index entries of ``buckets``, each as one incoming row that aggregates all its documents.

        Only generations that contain a requested bucket are read.
        """
        if not (locations := self._versions.current()):
            return empty_dataframe(self._spark, _INCOMING_SCHEMA)
        requested = checkpoint_and_measure(buckets)
        records = [
            self._spark.read.parquet(
                (locations[generation] / "records").path
            ).withColumn("generation", lit(generation))
            for generation in _get_referenced_generations(requested.rows)
        ]
        if not records:
            return empty_dataframe(self._spark, _INCOMING_SCHEMA)
        entries = reduce(DataFrame.unionByName, records).filter("is_entry")
        return entries.join(
            requested.for_join(), ["bucket", "generation"], "left_semi"
        ).selectExpr(
            "hash",
            "text",
            "n_bytes",
            "keep_id AS doc_id",
            "group_size AS n_rows",
            "false AS is_document",
        )


def _get_referenced_generations(references: DataFrame) -> list[int]:
    """Collect the generations referenced by the given slots or buckets. There is at most one per insert."""
    return sorted(
        generation
        for (generation,) in references.select("generation")
        .dropna()
        .distinct()
        .collect()
    )


def _build_index_records(df: DataFrame) -> DataFrame:
    """Build a record per document, partitioned by bucket or overflow page.

    The first row in each group of identical texts becomes the index entry and is the only one that stores the text.
    """
    is_skewed = col("n_pages") > 1
    salted = df.withColumn(
        "overflow", when(is_skewed, assign_salt("doc_id", "n_pages") + 1).otherwise(0)
    )
    partition_key = when(is_skewed, xxhash64("hash", "overflow")).otherwise(
        col("bucket")
    )
    partitioned = salted.withColumn("owner", partition_key).repartition("owner")

    chain_window = Window.partitionBy("owner", "hash", "overflow").orderBy("text")
    text_window = Window.partitionBy("owner", "hash", "overflow", "text").orderBy(
        desc("doc_id"), "is_document"
    )
    unbounded_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumns(
        {
            "is_entry": row_number().over(text_window) == 1,
            "keep_id": F.max("doc_id").over(unbounded_text_window),
            "group_size": F.sum("n_rows").over(unbounded_text_window),
        }
    )
    chained = ranked.withColumn("chain", dense_rank().over(chain_window)).filter(
        "is_entry OR is_document"
    )
    return chained.select(
        *(
            "bucket",
            *_ADDRESS_COLUMNS,
            "doc_id",
            "keep_id",
            "group_size",
            "n_bytes",
            "is_entry",
            "is_document",
        ),
        sha2("text", 256).alias("text_sha256"),
        when(col("is_entry"), col("text")).alias("text"),
    )


def _resolve_duplicates(records: DataFrame) -> DataFrame:
    """Merge entries with identical text across overflow pages and return each document's deduplication result."""
    entries = records.filter("is_entry AND overflow > 0")
    totals = entries.groupBy("hash", "text").agg(
        F.max("keep_id").alias("last_id"), F.sum("group_size").alias("n_rows")
    )
    merged = entries.join(broadcast_if_small(totals), ["hash", "text"]).select(
        *_ADDRESS_COLUMNS, "last_id", "n_rows"
    )
    documents = records.filter("is_document").join(
        broadcast_if_small(merged), _ADDRESS_COLUMNS, "left"
    )
    keep_id = coalesce("last_id", "keep_id")
    return documents.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("n_rows", "group_size").alias("group_size"),
        (col("is_entry") & keep_id.eqNullSafe(col("doc_id"))).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Texts are compared byte for byte after ASCII lowercasing, with null treated as empty. Exactly one row per duplicate
    group is kept, one with the largest id. Repeated input rows are each counted and returned. Null ids sort lowest.
    Empty input produces an empty result. Very long texts are shuffled and compared in full, like any other.

    A temporary index is built in the shared folder, with buckets sized for the session's shuffle partitions, and
    deleted afterwards. Use :class:`TextIndex` to persist an index across batches.
    """
    spark = docs.sparkSession
    target_bucket_bytes = estimate_corpus_bytes(docs) // (
        BUCKETS_PER_TASK * shuffle_partitions(spark)
    )
    with ScratchSpace(spark) as scratch:
        index = TextIndex(
            spark,
            scratch.folder(),
            min(max(target_bucket_bytes, MIN_BUCKET_BYTES), BUCKET_BYTES),
        )
        return stage_to_parquet(index.insert(docs))
