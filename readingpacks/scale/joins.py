"""Skew-tolerant joins: size-based broadcasts, Bloom filters and salting of hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from readingpacks.scale.lineage import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 20_000
MAX_SALTS = 4096
MAX_PUSHED_KEYS = 5_000
MAX_LOOKUP_KEYS = 500
MAX_ROWS_AT_ONCE = 50_000
# Maximum 64-byte blocks per Bloom filter, sized for 50 million keys. More keys only raise the false positive rate.
MAX_BLOOM_BLOCKS = 1 << 20

_IN_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_BYTES_PER_FIELD = 16
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_BITS_PER_KEY = 4


def _sql_literal(key: int | str | None) -> str:
    """Format a key as a SQL literal. Strings are hex-encoded, so they need no escaping."""
    if isinstance(key, str):
        return f"string(X'{key.encode().hex()}')"
    return "NULL" if key is None else f"{key}L"


def _build_pushdown_predicate(
    key: str, values: Sequence[int | str | None], in_threshold: int
) -> str:
    """Build a SQL predicate that matches ``values`` and can be pushed down to a Parquet scan.

    For an IN list longer than ``in_threshold``, Parquet checks only the min and max against its statistics, and so
    reads the whole range between them. The values are therefore repeated in short IN lists, unless there are too many.
    """

    def build_in_clause(batch: Sequence[int | str | None]) -> str:
        return f"{key} IN ({', '.join(map(_sql_literal, batch))})"

    if not 0 < in_threshold < len(values) <= MAX_LOOKUP_KEYS:
        return build_in_clause(values)
    return f"{build_in_clause(values)} AND ({' OR '.join(map(build_in_clause, batched(values, in_threshold)))})"


@dataclass(frozen=True)
class MeasuredFrame:
    """Checkpointed ``rows`` with their measured size, and any extra metrics (``figures``) from the same pass."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict

    @property
    def is_small(self) -> bool:
        """Whether the rows are small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def for_join(self, part: DataFrame | None = None) -> DataFrame:
        """Return the rows, or a derived ``part`` that is no larger, with a broadcast hint only if the rows are small.

        Above ``MAX_BROADCAST_BYTES`` both sides are shuffled, and adaptive query execution splits skewed partitions.
        """
        df = self.rows if part is None else part
        return broadcast(df) if self.is_small else df.hint("merge")

    def at_once(self) -> DataFrame:
        """Return the rows, coalesced to one partition if so few that aggregating there is faster than a shuffle."""
        return (
            self.rows.coalesce(1)
            if self.is_small and self.n_rows <= MAX_ROWS_AT_ONCE
            else self.rows
        )

    def prefilter(self, large_df: DataFrame, key: str) -> DataFrame:
        """Semi-join ``large_df`` to this frame on ``key``, allowing false positives. ``large_df`` is never shuffled."""
        if self.is_small:
            return large_df.join(self.for_join(), key, "left_semi")
        return self.sift(large_df, key)[0]

    def exclude(self, large_df: DataFrame, key: str) -> DataFrame:
        """Return the exact anti-join of ``large_df`` with this frame on ``key``, shuffling few of the retained rows."""
        if self.is_small:
            return large_df.join(self.for_join(), key, "left_anti").select(
                *large_df.columns
            )
        candidates, unmatched = self.sift(large_df, key)
        return unmatched.unionByName(candidates.join(self.for_join(), key, "left_anti"))

    def sift(self, large_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``large_df`` into possible matches and definite non-matches on ``key``, using a Bloom filter."""
        n_blocks = min(self.n_rows // _KEYS_PER_BLOCK + 1, MAX_BLOOM_BLOCKS)
        block_index = pmod(xxhash64(key), lit(n_blocks))
        key_hash = F.hash(key)
        word_index = pmod(
            shiftright(key_hash, 6 * _BITS_PER_KEY), lit(_WORDS_PER_BLOCK)
        )
        bits = (
            call_function("shiftleft", expr("1L"), shiftright(key_hash, 6 * i))
            for i in range(_BITS_PER_KEY)
        )
        mask = reduce(Column.bitwiseOR, bits)
        words = array(
            *(
                bit_or(when(word_index == i, mask).otherwise(0))
                for i in range(_WORDS_PER_BLOCK)
            )
        )
        blocks = broadcast(
            self.rows.groupBy(block_index.alias("_block")).agg(words.alias("_words"))
        )
        might_contain = (block_index == col("_block")) & (
            col("_words")[word_index].bitwiseAND(mask) == mask
        )
        return large_df.join(blocks, might_contain, "left_semi"), large_df.join(
            blocks, might_contain, "left_anti"
        )

    def fetch(self, large_df: DataFrame, key: str) -> DataFrame:
        """Return the exact semi-join of ``large_df`` with this frame on an integer or string ``key``.

        Very few non-matching rows are shuffled. Small key sets are pushed down to the scan as a filter. With up to
        ``MAX_LOOKUP_KEYS`` keys, the scan skips every row group and page that contains none of them. With more, it
        skips only those outside their min/max range.
        """
        if self.is_small and 0 < self.n_rows <= MAX_PUSHED_KEYS:
            values = [value for (value,) in self.rows.select(key).collect()]
            return large_df.filter(
                _build_pushdown_predicate(
                    key, values, int(large_df.sparkSession.conf.get(_IN_LIST_SETTING))
                )
            )
        candidates = self.prefilter(large_df, key)
        return (
            candidates
            if self.is_small
            else candidates.join(self.for_join(), key, "left_semi")
        )


def checkpoint_and_measure(df: DataFrame, **aggregates: Column) -> MeasuredFrame:
    """Checkpoint ``df``, collecting its row count, estimated size and any ``aggregates`` in the same pass."""
    schema = df.schema
    variable_width_columns = (
        field.name
        for field in schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    )
    text = concat_ws(
        "", *(expr(f"string(`{name}`)") for name in variable_width_columns)
    )
    row_bytes = octet_length(text).cast("long") + len(schema) * _BYTES_PER_FIELD
    checkpointed, metrics = checkpoint_with_metrics(
        df, n_rows=count("*"), n_bytes=F.sum(row_bytes), **aggregates
    )
    return MeasuredFrame(
        checkpointed, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it if its measured size is within the threshold."""
    return checkpoint_and_measure(df).for_join()


class Salting:
    """Salted joins between two large DataFrames with skewed join keys. Hot keys are detected lazily and cached.

    The rows of a hot key are distributed over a number of salts proportional to its row count, and the few matching
    rows on the other side are replicated once per salt. Other keys are not salted, and without hot keys a regular join
    is used. ``at_most`` is an optional upper bound on the rows per key; if it is low enough, detection is skipped.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], at_most: int | None = None
    ) -> None:
        self._rows = df.select(*keys)
        self._keys = list(keys)
        self._at_most = at_most

    @cached_property
    def _hot(self) -> DataFrame | None:
        if self._at_most is not None and self._at_most <= ROWS_PER_SALT:
            return None
        counts = (
            self._rows.dropna()
            .groupBy(*self._keys)
            .count()
            .filter(col("count") > ROWS_PER_SALT)
        )
        n_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
        hot_keys = checkpoint_and_measure(
            counts.select(*self._keys, n_salts.alias("_n_salts"))
        )
        return hot_keys.for_join() if hot_keys.n_rows else None

    def look_up(
        self, left: DataFrame, right: MeasuredFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`join`, but broadcast ``right`` if it is small, skipping hot key detection and salting."""
        if right.is_small:
            return left.join(right.for_join(), self._keys, how)
        return self.join(left, right.rows, spread_by, how)

    def join(
        self, left: DataFrame, right: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join, where ``left`` is the skewed side and ``right`` has few rows per key.

        The salt is derived from ``spread_by``, a column of ``left`` that varies within a key.
        """
        if self._hot is None:
            return left.join(right, self._keys, how)
        n_salts = coalesce("_n_salts", lit(1))
        left = left.join(self._hot, self._keys, "left").withColumn(
            "_salt", pmod(xxhash64(spread_by), n_salts)
        )
        right = right.join(self._hot, self._keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            left.drop("_n_salts")
            .join(right.drop("_n_salts"), [*self._keys, "_salt"], how)
            .drop("_salt")
        )
