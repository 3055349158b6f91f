"""Synthetic test documents and reference implementations of the operators' shared logic."""

import re
from collections.abc import Iterable, Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "\N{NO-BREAK SPACE}É\x00\x1c😀",
    "lorem ipsum dolor " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "hash bucket slot chunk size digest tokens spans score kept keep_id component_id position selected document "
    "pool name stream block number row id count lines dropped words shingles start key license quality label "
    "packed shard token_id piece item terms counts norm rank found conversation place kind fault edits band step"
).split()


def with_conflicting_columns(columns: dict[str, pa.Array]) -> pa.Table:
    """Build a table from ``columns`` plus filler columns that expose name collisions with operator internals."""
    filler = pa.array(["x"] * len(next(iter(columns.values()))), pa.string())
    return pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, filler))


def make_document_table(
    texts: Sequence, ids: Sequence | None = None, sources: Sequence | None = None
) -> pa.Table:
    """Build an Arrow table of documents, numbered from 0 unless ``ids`` is given."""
    return with_conflicting_columns(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources or [None] * len(texts), pa.string()),
        }
    )


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    sources: Sequence | None = None,
):
    """Build a DataFrame of documents using ``make_document_table``."""
    return spark.createDataFrame(make_document_table(texts, ids, sources))


def column(df: DataFrame, name: str) -> list:
    """Collect one column of a per-document DataFrame, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[name].to_pylist()


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` and ``benchmark`` tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of alphabetic words sampled uniformly from a vocabulary of the given size."""
    digit_to_letter = str.maketrans("0123456789", "aeioubkrst")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(n_words)
    )


def edited(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def shingle_set(text: str | None, n_words: int = 5) -> frozenset[tuple[str, ...]]:
    """Return the word shingles that represent ``text`` in the Jaccard similarity join."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan has no Python operators, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
