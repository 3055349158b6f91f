"""Shortest paths in layered graphs, with ties broken lexicographically by label using prefix doubling.

A graph is a sequence of *steps*. At step ``i``, the arc from state ``s`` to state ``t`` costs ``costs[i, s, t]`` and
emits ``labels[i, s, t]``. A state's outgoing arcs must have distinct labels. Multiple graphs are solved in one batch.

Dynamic programming finds the arcs that lie on a shortest path, and each becomes a node to be ranked. A node's rank
orders the label sequence of the best path starting at that node. Ranks initially cover one step, and each round of
pointer jumping doubles the prefix length. The final ranks order complete paths and are comparable across graphs.
"""

import numpy as np

from readingpacks.llm.arrays import offsets_to_row_indices, find_run_offsets

NO_ARC_COST = 1 << 60


def _compute_costs_to_exit(
    costs: np.ndarray, offsets: np.ndarray, exit_states: np.ndarray
) -> np.ndarray:
    """Compute the minimum cost from each state after each step to the exit state of that step's graph."""
    costs_to_exit = np.full(costs.shape[:2], NO_ARC_COST)
    first_steps, steps = offsets[:-1], offsets[1:] - 1
    costs_to_exit[steps, exit_states] = 0
    while (is_active := steps > first_steps).any():
        first_steps = first_steps[is_active]
        steps = steps[is_active] - 1
        costs_to_exit[steps] = (
            (costs[steps + 1] + costs_to_exit[steps + 1, None])
            .min(axis=2)
            .clip(max=NO_ARC_COST)
        )
    return costs_to_exit


class ShortestPaths:
    """Shortest paths from every entry state of each graph to its state in ``exit_states``. Graphs start at ``offsets``.

    Attributes:
        costs: the path cost per graph and entry state, or ``NO_ARC_COST`` if no path exists.
        ranks: the lexicographic rank of the path's labels, per graph and entry state.
    """

    def __init__(
        self,
        costs: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        exit_states: np.ndarray,
    ) -> None:
        path_costs = (
            costs + _compute_costs_to_exit(costs, offsets, exit_states)[:, None]
        ).clip(max=NO_ARC_COST)
        min_costs = path_costs.min(axis=2)
        steps, sources, targets = np.nonzero(
            (path_costs == min_costs[:, :, None]) & (path_costs < NO_ARC_COST)
        )
        # A sentinel node terminates all paths. It points to itself and has the lowest rank.
        sentinel = len(steps)

        def find_best_nodes(ranks: np.ndarray) -> np.ndarray:
            """Return the lowest-ranked outgoing node for each step and source state."""
            best = np.lexsort((ranks[:sentinel], sources, steps))[
                find_run_offsets(steps, sources)[:-1]
            ]
            nodes = np.full((len(costs) + 1, costs.shape[1]), sentinel)
            nodes[steps[best], sources[best]] = best
            return nodes

        ranks = np.append(labels[steps, sources, targets].astype(np.int64) + 1, 0)
        pointers = np.append(
            np.where(
                np.isin(steps + 1, offsets),
                sentinel,
                find_best_nodes(ranks)[steps + 1, targets],
            ),
            sentinel,
        )
        self._jumps = []
        while (pointers != sentinel).any():
            self._jumps.append(pointers)
            ranks = np.unique(
                ranks * (ranks.max() + 1) + ranks[pointers], return_inverse=True
            )[1]
            pointers = pointers[pointers]

        self._offsets = offsets
        self._sources = sources
        self._targets = targets
        self._starts = find_best_nodes(ranks)[offsets[:-1]]
        self.costs, self.ranks = min_costs[offsets[:-1]], ranks[self._starts]

    def states(self, entry_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source and target state of each step on the paths from ``entry_states``. The paths must exist."""
        first_steps = self._offsets[:-1]
        depths = (
            np.arange(self._offsets[-1])
            - first_steps[offsets_to_row_indices(self._offsets)]
        )
        nodes = np.empty(len(depths), np.int64)
        nodes[first_steps] = self._starts[np.arange(len(first_steps)), entry_states]
        for level, pointers in enumerate(self._jumps):
            steps = np.flatnonzero(depths >> level == 1)
            nodes[steps] = pointers[nodes[steps - (1 << level)]]
        return self._sources[nodes], self._targets[nodes]


def collapse_to_single_step(
    costs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse a graph into one step whose costs and labels represent the shortest path between each pair of states."""
    n_steps, n_states, _ = costs.shape
    tiled_per_exit = (np.tile(values, (n_states, 1, 1)) for values in (costs, labels))
    paths = ShortestPaths(
        *tiled_per_exit, np.arange(n_states + 1) * n_steps, np.arange(n_states)
    )
    return paths.costs.T, paths.ranks.T
