"""Connected components by iterative partition-local graph contraction."""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    spark_partition_id,
    xxhash64,
)

from readingpacks.scale.joins import Salting
from readingpacks.scale.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    stage_to_parquet,
)
from readingpacks.scale.tasks import map_partitions

EDGES_PER_TASK = 500_000


def _find_local_roots(
    edges: Iterator[tuple[str, str]], step: int
) -> Iterator[tuple[str, str]]:
    """Run union-find on one partition. Roots are chosen pseudorandomly, so that long chains shrink geometrically."""
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        root, child = sorted(
            map(find_root, edge),
            key=lambda node: blake2b(f"{step}/{node}".encode()).digest(),
        )
        parent[child] = root
    return ((node, find_root(node)) for node in parent)


def _relabel_nodes(
    df: DataFrame, column: str, names: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Relabel one of two columns using the ``names`` mapping. Salting handles the skew from giant components."""
    (other_column,) = set(df.columns) - {column}
    joined = Salting(df, [column], at_most).join(
        df, names.toDF(column, "_name"), spread_by=other_column, how="left"
    )
    return joined.withColumn(column, coalesce("_name", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of an edge list (two non-null string columns) with its ``component``.

    Each partition contracts the nodes connected by its own edges. The remaining edges between contracted nodes are
    repartitioned, and this repeats until none remain. Two nodes share a label if and only if they are in the same
    component; the label values are otherwise arbitrary.
    """
    labels = None
    for step in count():
        local_roots = map_partitions(
            edges,
            lambda rows, step=step: _find_local_roots(rows, step),
            "node string, leader string",
        )
        local_roots, metrics = checkpoint_with_metrics(
            local_roots.withColumn("task", spark_partition_id()),
            first=F.min("task"),
            last=F.max("task"),
        )
        mapping = local_roots.groupBy("node").agg(
            min_by("leader", xxhash64("leader", lit(step))).alias("component")
        )
        labels = (
            mapping
            if labels is None
            else checkpoint(_relabel_nodes(labels, "component", mapping))
        )
        if metrics["first"] == metrics["last"]:
            return labels
        # A node occurs at most once per task, whereas a leader may be the root of many nodes in every task.
        contracted = _relabel_nodes(
            _relabel_nodes(local_roots.drop("task"), "leader", mapping),
            "node",
            mapping,
            at_most=metrics["last"] + 1,
        )
        edges = stage_to_parquet(
            contracted.filter(col("node") != col("leader")).distinct()
        )
        if not (n_edges := edges.count()):
            return labels
        edges = edges.repartition(ceil(n_edges / EDGES_PER_TASK), "node", "leader")
