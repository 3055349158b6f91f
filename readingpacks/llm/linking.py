"""Group linked near-duplicates into connected components."""

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from readingpacks.scale import components
from readingpacks.scale.joins import Salting, checkpoint_and_measure
from readingpacks.scale.lineage import ScratchSpace


class UnionFind:
    """Track connected components among the rows of one task.

    A task emits only links that merge two components, so it emits fewer links than it has rows.
    """

    def __init__(self, n_rows: int) -> None:
        self.trees = np.arange(n_rows)

    def apart_from(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the index in ``candidates`` of the first member of each component that does not contain ``row``."""
        component_ids, first_indices = np.unique(
            self.trees[candidates], return_index=True
        )
        return first_indices[component_ids != self.trees[row]]

    def connect(self, row: int, neighbors: np.ndarray) -> np.ndarray:
        """Merge the components of ``row`` and its ``neighbors``, and return one neighbor per newly merged component."""
        representatives = neighbors[self.apart_from(row, neighbors)]
        is_merged = np.zeros(len(self.trees), bool)
        is_merged[self.trees[representatives]] = True
        self.trees[is_merged[self.trees]] = self.trees[row]
        return representatives


def find_connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``id`` with the smallest id in its connected component, as ``component_id``.

    ``links`` must be a materialized DataFrame with two id columns.
    """
    n_tasks = max(ceil(links.count() / components.EDGES_PER_TASK), 1)
    edges = links.select(
        *(col(name).cast("string") for name in links.columns)
    ).repartition(n_tasks)
    labelled = components.connected_components(edges).select(
        col("node").cast("long").alias("id"), "component"
    )
    labels = scratch.stage(labelled.coalesce(n_tasks))
    min_ids = checkpoint_and_measure(
        labels.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    return (
        Salting(labels, ["component"])
        .look_up(labels, min_ids, spread_by="id")
        .drop("component")
    )
