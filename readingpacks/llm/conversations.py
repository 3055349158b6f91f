"""Repair conversation structure with minimum-cost edits, and record an audit trail of the changes.

Each turn is a step in a graph over the grammar states (:mod:`readingpacks.llm.turn_edits`), and the repair is the
shortest path through it (:mod:`readingpacks.llm.least_paths`). Each task ranks the paths of many conversations at once.

Conversations of any length are distributed across tasks in blocks of turns. Each block is collapsed to a single step,
labelled with the ranks of its edit sequences. The shortest path through those steps is found recursively and gives the
entry and exit states of each block, so the blocks can then be repaired in parallel.
"""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lead,
    left,
    lit,
    make_valid_utf8,
    pmod,
    right,
    row_number,
    rtrim,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from readingpacks.llm.arrays import align_batches_to_runs
from readingpacks.llm.least_paths import ShortestPaths, collapse_to_single_step
from readingpacks.llm.turn_edits import (
    TURN_CONDITIONS,
    END,
    ROLE_CODES,
    START,
    STATES,
    EditTable,
    build_edit_table,
)
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.lineage import stage_to_parquet
from readingpacks.scale.ranking import number_rows
from readingpacks.scale.tasks import map_partitions

STEPS_PER_BLOCK = 2048
BLOCKS_PER_BAND = 32

FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_TURN_ORDER = ["turn", "role", "text"]
_BLOCK_KEYS = ["conversation", "block"]
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


def _order_short_conversations(turns: DataFrame) -> DataFrame:
    """Add ``place``, ``is_last`` and ``is_repeat`` to conversations that fit in one block, using a single shuffle."""
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    turn_window = Window.partitionBy("conversation").orderBy(*_TURN_ORDER, "is_repeat")
    flagged = turns.repartition("conversation").withColumn(
        "is_repeat", row_number().over(dedup_window) > 1
    )
    position = row_number().over(turn_window).cast("long") - 1
    return flagged.withColumns(
        {"place": position, "is_last": lead("is_repeat").over(turn_window).isNull()}
    )


def _order_long_conversations(turns: DataFrame, n_turns: int) -> DataFrame:
    """Add ``place``, ``is_last`` and ``is_repeat`` to conversations that span multiple blocks.

    Turns are sorted in range partitions (bands). Even identical rows are distributed over several bands.
    """
    n_bands = ceil(n_turns / (BLOCKS_PER_BAND * STEPS_PER_BLOCK))
    salted = turns.withColumn("band", spark_partition_id())
    salted = salted.repartitionByRange(n_bands, "conversation", *_TURN_ORDER, "band")
    banded = stage_to_parquet(salted.withColumn("band", spark_partition_id()))
    numbered = number_rows(banded, ["conversation"], col("band"), _TURN_ORDER, "place")
    indexed = stage_to_parquet(numbered.withColumn("place", col("place") - 1))

    first_occurrences = indexed.groupBy("conversation", "role", sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    last_turns = indexed.groupBy("conversation").agg(F.max("place").alias("place"))
    join_keys = ["conversation", "place"]
    flagged = indexed.join(
        first_occurrences.select(*join_keys, lit(False).alias("is_repeat")),
        join_keys,
        "left",
    )
    flagged = flagged.join(
        last_turns.withColumn("is_last", lit(True)), join_keys, "left"
    )
    return flagged.fillna({"is_repeat": True, "is_last": False})


def _classify_turns(ordered_turns: DataFrame) -> DataFrame:
    """Add each turn's first matching ``fault`` and its ``kind``, an index into ``turn_edits.TURN_KINDS``."""
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    condition_idx = (
        when(isnull("fault"), 0).when(col("fault") == "truncated", 1).otherwise(2)
    )
    role_idx = pmod(
        array_position(lit(list(ROLE_CODES)), left("role", lit(1))) - 1,
        lit(len(ROLE_CODES)),
    )
    kind = (role_idx * len(TURN_CONDITIONS) + condition_idx) * 2 + col("is_last").cast(
        "int"
    )
    with_faults = ordered_turns.withColumn("fault", fault)
    return with_faults.select(
        "conversation", "place", *_TURN_ORDER, "fault", kind.alias("kind")
    )


def _build_arcs(steps: pa.Table, edit_table: EditTable) -> tuple[np.ndarray, ...]:
    """Return the arc cost and label matrices for ``steps``, which are either turns or collapsed blocks."""
    if "kind" in steps.column_names:
        kinds = steps["kind"].to_numpy()
        return edit_table.costs[kinds], edit_table.labels[kinds]
    flat_arrays = (
        steps[name].combine_chunks().flatten().to_numpy()
        for name in ("costs", "labels")
    )
    return tuple(values.reshape(-1, len(STATES), len(STATES)) for values in flat_arrays)


def _find_path_states(
    steps: pa.Table, offsets: np.ndarray, edit_table: EditTable
) -> tuple[np.ndarray, np.ndarray]:
    entry_states, exit_states = (
        steps[name].to_numpy()[offsets[:-1]] for name in ("entry", "exit")
    )
    return ShortestPaths(*_build_arcs(steps, edit_table), offsets, exit_states).states(
        entry_states
    )


def _assign_blocks(
    steps: DataFrame, max_steps: int, edit_table: EditTable
) -> DataFrame:
    """Add each step's ``block`` and that block's ``entry`` and ``exit`` states on the shortest path."""
    steps = steps.withColumn("block", expr(f"place DIV {STEPS_PER_BLOCK}"))
    if max_steps <= STEPS_PER_BLOCK:
        return steps.withColumns({"entry": lit(START), "exit": lit(END)})

    def collapse_block(block: pa.Table) -> pa.Table:
        costs, labels = collapse_to_single_step(
            *_build_arcs(block.sort_by("place"), edit_table)
        )
        step = {
            "place": block["block"][:1],
            "costs": [costs.ravel()],
            "labels": [labels.ravel()],
        }
        return pa.table({"conversation": block["conversation"][:1], **step})

    def find_states(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        boundary_states = dict(
            zip(
                ("entry", "exit"),
                _find_path_states(block, np.array([0, len(block)]), edit_table),
            )
        )
        return pa.table(
            {
                "conversation": block["conversation"],
                "block": block["place"],
                **boundary_states,
            }
        )

    key_ddl = f"conversation {dict(steps.dtypes)['conversation']}"
    blocks = steps.drop(*_TURN_ORDER, "fault").groupBy(*_BLOCK_KEYS)
    collapsed = stage_to_parquet(
        blocks.applyInArrow(
            collapse_block,
            f"{key_ddl}, place long, costs array<long>, labels array<long>",
        )
    )
    parent_blocks = _assign_blocks(
        collapsed, ceil(max_steps / STEPS_PER_BLOCK), edit_table
    ).groupBy(*_BLOCK_KEYS)
    return steps.join(
        parent_blocks.applyInArrow(
            find_states, f"{key_ddl}, block long, entry long, exit long"
        ),
        _BLOCK_KEYS,
    )


def _with_edits(turns: DataFrame, edit_table: EditTable) -> DataFrame:
    """Add the minimum-cost edits for each turn. All turns of a block must be in the same partition."""
    base_cols = ["conversation", "place", *_TURN_ORDER, "fault"]

    def select_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for steps, offsets in align_batches_to_runs(batches, "step"):
            flat_idx = np.ravel_multi_index(
                (
                    steps["kind"].to_numpy(),
                    *_find_path_states(steps, offsets, edit_table),
                ),
                edit_table.costs.shape,
            )
            edit_arrays = [
                values.take(flat_idx)
                for values in (edit_table.edits, edit_table.costs, edit_table.roles)
            ]
            yield from pa.table(
                steps.select(base_cols).columns + edit_arrays,
                [*base_cols, "edits", "cost", "roles"],
            ).to_batches()

    steps = turns.sortWithinPartitions("conversation", "place").withColumn(
        "step", col("place") % STEPS_PER_BLOCK
    )
    base_schema = ", ".join(map(" ".join, turns.select(*base_cols).dtypes))
    return steps.mapInArrow(
        select_edits, f"{base_schema}, edits string, cost long, roles array<string>"
    )


def _build_repaired_turns() -> Column:
    def apply_edit(role: Column, index: Column) -> Column:
        edit = substring("edits", index + 1, 1)
        text = when(edit == "I", "").otherwise(col("text"))
        return when(
            edit != "D",
            struct(coalesce(role, "role").alias("role"), text.alias("text")),
        )

    return array_compact(transform("roles", apply_edit)).alias("repaired")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each row is returned with ``place``, its zero-based position in the conversation, and with:

    - ``fault``: the first match among ``blank``, ``duplicate`` (same role and text as an earlier turn) and
      ``truncated`` (no sentence-ending punctuation), otherwise null. Blank and duplicate turns are always deleted;
    - ``edits`` and their ``cost``: D (delete), K (keep) or R (reassign role), plus I for each empty turn inserted
      next to it. Ties between repairs of equal cost are broken by the ASCII order of their edits;
    - ``repaired``: the turns (``role``, ``text``) that replace it.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as a single space, and
    a repeated row as a duplicate. Rows with a null ``conv_id`` form one conversation. Empty input gives empty output.
    Texts and conversations may have any length; in multi-block conversations, texts are compared by SHA-256 digest.
    """
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit(" ")))
        for name in ("role", "text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    df = turns.select(struct("conv_id"), col("turn").cast("long"), role, text).toDF(
        "conversation", *_TURN_ORDER
    )
    long_sizes = (
        df.groupBy("conversation").count().filter(col("count") > STEPS_PER_BLOCK)
    )
    long_convs = checkpoint_and_measure(
        long_sizes, most=F.max("count"), total=F.sum("count")
    )
    edit_table = build_edit_table()

    short_df = (
        df.join(long_convs.for_join(), "conversation", "left_anti")
        if long_convs.n_rows
        else df
    )
    edited = _with_edits(
        _assign_blocks(
            _classify_turns(_order_short_conversations(short_df)),
            STEPS_PER_BLOCK,
            edit_table,
        ),
        edit_table,
    )
    if long_convs.n_rows:
        long_df = _order_long_conversations(
            df.join(long_convs.for_join(), "conversation", "left_semi"),
            long_convs.figures["total"],
        )
        blocks = _assign_blocks(
            _classify_turns(long_df), long_convs.figures["most"], edit_table
        )
        edited = edited.union(_with_edits(blocks.repartition(*_BLOCK_KEYS), edit_table))
    return edited.select(
        "conversation.conv_id",
        "place",
        *_TURN_ORDER,
        "fault",
        "edits",
        "cost",
        _build_repaired_turns(),
    )


def _audit_conversations(turns: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, rows in groupby(turns, itemgetter(0)):
        counts, audit, digest = Counter(), bytearray(), sha256()
        prev_turn = None
        prev_role_code = None
        separator = b""
        for _, turn, role_code, fault, edits, cost, lines in rows:
            if edits is None:
                continue
            counts[fault] += 1
            counts["cost"] += cost
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            counts["illegal"] += (
                prev_role_code is not None
                and prev_role_code + role_code not in VALID_ROLE_TRANSITIONS
            )
            prev_turn, prev_role_code = turn, role_code
            audit += edits.encode()
            for line in lines:
                digest.update(separator + line)
                separator = b"\n"
        yield conv_id, *(
            counts[name] for name in _COUNT_COLUMNS
        ), audit.decode(), digest.hexdigest()


def summarize_repairs(
    repairs: DataFrame, expected_ids: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of :func:`repair_conversations` by ``conv_id``.

    ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions, both before the repair. The
    remaining columns are a count per fault, the total ``cost``, ``audit`` (all edits in order) and ``repaired_sha256``
    (the digest of the repaired turns as ``role:text`` lines). An id in ``expected_ids`` that has no turns gets zero
    counts, an empty audit and the digest of the empty string.

    The digest must be computed sequentially, so each conversation streams through one task, buffering only its audit.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn.role, lit(":"), turn.text).cast("binary")
    )
    role_code = left("role", lit(1)).alias("initial")
    df = repairs.select(
        "conv_id",
        "place",
        "turn",
        role_code,
        "fault",
        "edits",
        "cost",
        lines.alias("lines"),
    )
    if expected_ids is not None:
        df = df.unionByName(
            expected_ids.select("conv_id").distinct(), allowMissingColumns=True
        )
    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"conv_id {dict(df.dtypes)['conv_id']}, {count_fields}, audit string, repaired_sha256 string"
    sorted_df = df.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return map_partitions(sorted_df.drop("place"), _audit_conversations, schema)
