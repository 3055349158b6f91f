"""Interleave sources according to target weights with Pfair scheduling, using only the DataFrame API.

Each source's documents are randomly ordered and split into blocks. For a source with normalized weight ``w``, block
``j`` (zero-based) is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned
to the released block with the earliest deadline (:mod:`readingpacks.llm.deadlines`). This meets every deadline, so
after any number of slots each source is less than one block from its target share.

Weights, blocks and the schedule are all DataFrames, so any number of sources is supported. The schedule is computed
from counts alone. Documents are shuffled once, by hash band, so that no single task receives all of a large source.
"""

from collections.abc import Mapping
from math import ceil, log10
from types import EllipsisType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    upper,
    when,
    xxhash64,
)

from readingpacks.llm.deadlines import schedule_earliest_deadline_first
from readingpacks.llm.rows import create_literal_df
from readingpacks.scale.concurrency import shuffle_partitions
from readingpacks.scale.joins import (
    MeasuredFrame,
    broadcast_if_small,
    checkpoint_and_measure,
)
from readingpacks.scale.lineage import ScratchSpace, checkpoint
from readingpacks.scale.ranking import exclusive_running_sum

DOCS_PER_BLOCK = 8
DOCS_PER_BAND = 20_000
# Weight precision in digits, relative to the total weight. Allows 10^11 blocks per source without decimal overflow.
WEIGHT_DIGITS = 26

# A DataFrame with ``source`` and ``weight`` columns, or a mapping in which ``...`` pools all unlisted sources as one.
Weights = DataFrame | Mapping[str | None | EllipsisType, float]

_POOL_STREAM = "pool"
_BAND_KEYS = ["stream", "band"]


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, docs_per_block: int = DOCS_PER_BLOCK
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that downsamples large sources without exhausting small ones early.

    A source up to the mean size is weighted by its block count, so all its rows are selected. Above the mean, weight
    grows as size to the power ``exponent``. Null is treated as its own source, and empty input returns no weights.
    """
    counts = checkpoint(
        docs.select(col("source").cast("string")).groupBy("source").count()
    )
    size = col("count")
    mean = counts.agg(avg("count")).first()[0] or 1
    target_size = when(size <= mean, size).otherwise(
        least(size, mean * (size / mean) ** exponent)
    )
    return counts.select("source", F.ceil(target_size / docs_per_block).alias("weight"))


def _stream_key(source: Column) -> Column:
    """Build a non-null key that sorts the null source first, then other sources by name, all before the pool."""
    return concat_ws("=", lit("named"), source.cast("string"))


def _as_table(docs: DataFrame, weights: Weights) -> tuple[DataFrame, Column]:
    """Return a DataFrame of ``stream`` and ``weight`` (a decimal string), and an expression for a document's stream."""
    stream = _stream_key(col("document.source"))
    if isinstance(weights, DataFrame):
        return (
            weights.select(
                _stream_key(col("source")).alias("stream"), col("weight").cast("string")
            ),
            stream,
        )
    keys = [
        (
            _POOL_STREAM
            if source is ...
            else "named" if source is None else f"named={source}"
        )
        for source in weights
    ]
    rows = [
        {"stream": key, "weight": str(weight)}
        for key, weight in zip(keys, weights.values())
    ]
    weights_df = create_literal_df(
        docs.sparkSession, rows, "stream string, weight string"
    )
    return weights_df, when(stream.isin(keys), stream).otherwise(_POOL_STREAM)


def _scale_weights_to_integers(sizes: DataFrame, weights: DataFrame) -> MeasuredFrame:
    """Return each non-empty stream with positive weight, its ``count``, and its weight scaled to integer ``parts``."""
    weight = col("weight").cast("double")
    is_valid = weight.isNull() | (weight >= 0) & (weight < float("inf"))
    streams = weights.join(sizes, "stream", "left")
    is_active = (weight > 0) & isnotnull("count")
    agg_exprs = bool_and(is_valid), F.max(when(is_active, weight)), count_if(is_active)
    all_valid, max_weight, n_active = streams.agg(*agg_exprs).first()
    if all_valid is False:
        raise ValueError("every weight must be a finite number of 0 or more")
    # Scale by shifting the exponent in the string, because multiplying a double would lose precision.
    shift = WEIGHT_DIGITS - ceil(log10(max_weight) + log10(n_active)) if n_active else 0
    mantissa, exponent = (get(split(upper("weight"), "E"), i) for i in range(2))
    scaled = concat(mantissa, lit("E"), coalesce(exponent.cast("int"), lit(0)) + shift)
    decimal_type = f"decimal({WEIGHT_DIGITS + 1})"
    parts = greatest(F.sum(scaled.cast(decimal_type)), lit(1)).cast(decimal_type)
    return checkpoint_and_measure(
        streams.filter(is_active).groupBy("stream", "count").agg(parts.alias("parts"))
    )


def _schedule_blocks(
    bands: DataFrame, streams: MeasuredFrame, docs_per_block: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute ``release``, ``deadline`` and ``slot`` for each ``block``, plus a sentinel block ending each stream."""
    first_block, end_block, n_blocks = (
        expr(f"({n_rows} + {docs_per_block - 1}) DIV {docs_per_block}")
        for n_rows in ("offset", "offset + size", "count")
    )
    total_parts, max_blocks_per_part = streams.rows.agg(
        F.sum("parts"), F.max((n_blocks + 1) / col("parts").cast("double"))
    ).first()
    total_parts = int(total_parts or 1)
    n_slots = ceil(total_parts * (max_blocks_per_part or 0) * (1 + 1e-9))
    if n_slots * docs_per_block >= 2**62:
        raise ValueError(
            "a weight is so small that the positions of its source's rows would not fit into 64 bits"
        )

    data_blocks = bands.filter(first_block < end_block).select(
        "stream", "parts", explode(sequence(first_block, end_block - 1)).alias("block")
    )
    sentinel_blocks = streams.rows.select("stream", "parts", n_blocks, lit(True))
    blocks = data_blocks.withColumn("is_lacking", lit(False)).union(sentinel_blocks)
    schedule_cols = {
        "release": expr(f"block * {total_parts}BD DIV parts"),
        "deadline": expr(f"((block + 1) * {total_parts}BD + parts - 1) DIV parts"),
        "parts": col("parts").cast("double"),
    }
    tiebreakers = [desc("parts"), "stream"]
    return scratch.stage(
        schedule_earliest_deadline_first(
            blocks.withColumns(schedule_cols),
            tiebreakers,
            n_slots,
            streams.n_rows,
            scratch,
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    docs_per_block: int = DOCS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Schedule every row of ``docs`` according to the target ``weights``. Requires ``doc_id`` and ``source`` columns.

    The result contains the input row as ``document``, its ``block`` within the source, that block's ``release``,
    ``deadline`` and ``slot``, and the row's ``position`` in the mixture. Deadline ties are broken by higher weight,
    then by source name. The mixture ends when the first source is exhausted, since the weights cannot be maintained
    after that; rows up to that point are marked ``selected``. A source's last block may be partial.

    Weights are interpreted as exact decimals, to ``WEIGHT_DIGITS`` digits, regardless of corpus size. Multiple weights
    for a source are summed. Null is treated as its own source. Rows from a source with no weight are not selected and
    have null scheduling columns. Sources with no rows are ignored, and their weight is redistributed to the others.

    Rows with null or duplicate ids are scheduled normally, ordered by a hash of all their columns. Texts, whether long
    or empty, affect only that hash. Empty input returns an empty DataFrame.
    """
    if docs_per_block < 1:
        raise ValueError("a block needs at least one document")
    weights_df, stream = _as_table(docs, weights)
    df = docs.select(struct("*").alias("document")).withColumn("stream", stream)
    sizes = checkpoint_and_measure(df.groupBy("stream").count(), largest=F.max("count"))
    streams = _scale_weights_to_integers(sizes.for_join(), weights_df)

    n_bands = max(
        4 * shuffle_partitions(docs.sparkSession),
        (sizes.figures["largest"] or 0) // DOCS_PER_BAND,
    )
    content_hash = xxhash64(col("document").cast("string"))
    doc_id = col("document.doc_id")
    shuffle_hash = xxhash64(lit(seed), doc_id, when(doc_id.isNull(), content_hash))
    df = df.withColumn(
        "band", shiftright(shiftrightunsigned(shuffle_hash, 33) * n_bands, 31)
    )
    band_sizes = (
        df.groupBy(*_BAND_KEYS)
        .agg(count("*").alias("size"))
        .join(streams.for_join(), "stream")
    )
    bands = checkpoint(
        band_sizes.withColumn(
            "offset", exclusive_running_sum("size", ["stream"], ["band"])
        )
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        blocks = _schedule_blocks(bands, streams, docs_per_block, scratch)
        (end_slot,) = blocks.filter("is_lacking").agg(F.min("slot")).first()
        block_range = expr(
            f"sequence(offset DIV {docs_per_block}, (offset + size - 1) DIV {docs_per_block})"
        )
        band_blocks = bands.select(
            *_BAND_KEYS, "offset", explode(block_range).alias("block")
        ).join(blocks, ["stream", "block"])
        sorted_blocks = sort_array(
            collect_list(struct("block", "release", "deadline", "slot"))
        )
        band_schedules = broadcast_if_small(
            band_blocks.groupBy(*_BAND_KEYS, "offset").agg(
                sorted_blocks.alias("timetable")
            )
        )

    # The window and join use the same keys, so documents are not reshuffled even if the schedules cannot be broadcast.
    band_row_number = row_number().over(
        Window.partitionBy(*_BAND_KEYS).orderBy(
            shiftrightunsigned(shuffle_hash, 1), content_hash
        )
    )
    numbered = df.withColumn("in_band", band_row_number - 1).join(
        band_schedules, _BAND_KEYS, "left"
    )
    block_schedule = expr(
        f"timetable[int((offset % {docs_per_block} + in_band) DIV {docs_per_block})]"
    )
    return numbered.withColumn("times", block_schedule).select(
        "document",
        "times.*",
        expr(
            f"times.slot * {docs_per_block} + (offset + in_band) % {docs_per_block}"
        ).alias("position"),
        coalesce(col("times.slot") < (end_slot or 0), lit(False)).alias("selected"),
    )
