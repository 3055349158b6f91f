"""Compute many sums over overlapping term sets, evaluating each common subexpression only once.

Terms that occur in the same queries with the same counts are first grouped into one *node*. Pairs of nodes shared by
several queries are then iteratively replaced in those queries by a node for their sum. The result is a DAG whose
leaves are terms and whose last nodes are the queries.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple, Self

import numpy as np

from readingpacks.llm.arrays import lengths_to_offsets, ranges

# Each iteration pairs an operand with only this many of the next most frequent operands in its query, to keep long
# queries cheap. This limits how much work is shared but never changes the sums.
N_PARTNERS = 8


def _group_terms_by_query_set(
    queries: Sequence[Mapping[int, int]],
) -> dict[tuple[int, ...], Counter]:
    """Group term counts by the exact set of queries that share them.

    A term that occurs once in query A and three times in B contributes a count of 1 to (A, B) and 2 to (B,).
    """
    postings = defaultdict(dict)
    for query, terms in enumerate(queries):
        for term, count in terms.items():
            postings[term][query] = count
    groups = defaultdict(Counter)
    for term, counts in postings.items():
        prev_level = 0
        for level in sorted(set(counts.values())):
            groups[tuple(query for query, count in counts.items() if count >= level)][
                term
            ] += (level - prev_level)
            prev_level = level
    return groups


def _merge_shared_pairs(
    operands: list[set[int]], n_nodes: int
) -> list[tuple[int, int]]:
    """Merge shared pairs in ``operands`` into new nodes in place, most frequent first, and return the pairs."""
    node_queries, pairs = defaultdict(set), []
    for query, nodes in enumerate(operands):
        for node in nodes:
            node_queries[node].add(query)
    while True:
        pair_counts = Counter()
        for nodes in operands:
            ranked = sorted(nodes, key=lambda node: (-len(node_queries[node]), node))
            pair_counts.update(
                chain.from_iterable(
                    zip(ranked, ranked[gap:]) for gap in range(1, N_PARTNERS + 1)
                )
            )
        if not (
            shared_pairs := [
                pair for pair, n_queries in pair_counts.most_common() if n_queries > 1
            ]
        ):
            return pairs
        for a, b in shared_pairs:
            if len(common := node_queries[a] & node_queries[b]) > 1:
                node = n_nodes + len(pairs)
                pairs.append((a, b))
                node_queries[a], node_queries[b], node_queries[node] = (
                    node_queries[a] - common,
                    node_queries[b] - common,
                    common,
                )
                for query in common:
                    operands[query] ^= {a, b, node}


class SharingDag(NamedTuple):
    """An array-backed DAG of shared partial sums.

    Attributes:
        n_nodes: the number of accumulators. The last ``n_queries`` hold the query results.
        term_offsets: the start of each term's edges in ``term_nodes`` (target nodes) and ``repeats`` (multipliers).
        levels: one ``(nodes, operand offsets, operands)`` tuple per depth, in topological order.
    """

    n_nodes: int
    n_queries: int
    term_offsets: np.ndarray
    term_nodes: np.ndarray
    repeats: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def mine(cls, queries: Sequence[Mapping[int, int]], n_terms: int) -> Self:
        """Build the DAG from queries given as mappings of zero-based term id to count."""
        groups = _group_terms_by_query_set(queries)
        shared = [query_ids for query_ids in groups if len(query_ids) > 1]
        query_operands = [set() for _ in queries]
        for node, query_ids in enumerate(shared):
            for query in query_ids:
                query_operands[query].add(node)
        pairs = _merge_shared_pairs(query_operands, len(shared))
        operands = [*[()] * len(shared), *pairs, *query_operands]
        terms = [
            *(groups[key] for key in shared),
            *[{}] * len(pairs),
            *(groups[(i,)] for i in range(len(queries))),
        ]

        depths, nodes_by_depth = [], defaultdict(list)
        for node, children in enumerate(operands):
            depths.append(max((depths[child] + 1 for child in children), default=0))
            nodes_by_depth[depths[-1]].append(node)
        levels = []
        for nodes in (nodes_by_depth[depth] for depth in range(1, len(nodes_by_depth))):
            children = [list(operands[node]) for node in nodes]
            levels.append(
                (
                    np.array(nodes),
                    lengths_to_offsets(list(map(len, children)))[:-1],
                    np.concatenate(children),
                )
            )
        edges = sorted(
            (term, node, n)
            for node, term_counts in enumerate(terms)
            for term, n in term_counts.items()
        )
        edge_terms, nodes, repeats = np.array(edges, np.int64).reshape(-1, 3).T
        term_offsets = np.searchsorted(edge_terms, np.arange(n_terms + 1))
        return cls(len(operands), len(queries), term_offsets, nodes, repeats, levels)

    @property
    def n_additions(self) -> int:
        """The number of additions for a document that contains every term."""
        return len(self.term_nodes) + sum(len(operands) for *_, operands in self.levels)

    def sums(
        self, terms: np.ndarray, columns: np.ndarray, values: np.ndarray, n_columns: int
    ) -> np.ndarray:
        """Return one row of sums per query, given a sparse matrix in COO form (``terms``, ``columns``, ``values``)."""
        accumulators = np.zeros((self.n_nodes, n_columns), np.int64)
        n_edges = np.diff(self.term_offsets)[terms]
        edges = ranges(self.term_offsets[terms], n_edges)
        flat_indices = self.term_nodes[edges] * n_columns + np.repeat(columns, n_edges)
        np.add.at(
            accumulators.reshape(-1),
            flat_indices,
            self.repeats[edges] * np.repeat(values, n_edges),
        )
        for nodes, offsets, operands in self.levels:
            accumulators[nodes] += np.add.reduceat(accumulators[operands], offsets)
        return accumulators[self.n_nodes - self.n_queries :]
