"""Candidate filtering and verification for the Jaccard similarity join, within a single task.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008), but vectorized over
all candidates of each probe set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from readingpacks.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
)
from readingpacks.llm.linking import UnionFind

N_SUFFIX_PIVOTS = 7

LINKS_SCHEMA = "set_id long, partner_id long"


class PrefixIndex:
    """An inverted index over the prefixes of a table's first ``n_indexed`` sets. Any set in the table can probe it.

    Tokens are addressed by their position in the flattened array of all sets.
    """

    def __init__(self, sets: pa.Table, n_indexed: int, threshold: Fraction) -> None:
        tokens, offsets = from_binary(sets["tokens"], np.int64)
        unique_tokens, self._ranks = np.unique(tokens, return_inverse=True)
        self._n_hosts = n_indexed
        self._n_ranks = len(unique_tokens)
        self._above, self._below = threshold.as_integer_ratio()
        self._sizes = sets["size"].to_numpy()
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._prefix_ends = self._ends + -self._sizes * self._above // self._below + 1
        self._rows = offsets_to_row_indices(offsets)
        self._row_and_rank = self._rows * self._n_ranks + self._ranks

        prefix_positions = ranges(
            self._starts[:n_indexed], (self._prefix_ends - self._starts)[:n_indexed]
        )
        self._postings = prefix_positions[np.argsort(self._ranks[prefix_positions])]
        self._list_lengths = np.bincount(
            self._ranks[prefix_positions], minlength=self._n_ranks
        )
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def candidates(self, probe: int) -> np.ndarray:
        """Return indexed rows before ``probe`` that pass the prefix, length, positional and suffix filters.

        The most likely matches come first.
        """
        prefix = self._ranks[self._starts[probe] : self._prefix_ends[probe]]
        hits = self._postings[
            ranges(self._list_starts[prefix], self._list_lengths[prefix])
        ]
        n_hits = np.bincount(self._rows[hits], minlength=self._n_hosts)
        last_hit = np.zeros(self._n_hosts, np.int64)
        np.maximum.at(last_hit, self._rows[hits], hits)
        candidates = np.flatnonzero(n_hits[:probe])
        candidates = candidates[self._has_fitting_length(probe, candidates)]

        # All shared tokens up to the last hit are counted, so the shorter suffix bounds the remaining overlap.
        candidate_pos = last_hit[candidates] + 1
        probe_pos = (
            self._starts[probe]
            + np.searchsorted(prefix, self._ranks[candidate_pos - 1])
            + 1
        )
        n_needed = self._min_overlaps(probe, candidates) - n_hits[candidates]
        is_feasible = (
            np.minimum(
                self._ends[probe] - probe_pos, self._ends[candidates] - candidate_pos
            )
            >= n_needed
        )
        candidates, probe_pos, candidate_pos, n_needed = (
            arr[is_feasible] for arr in (candidates, probe_pos, candidate_pos, n_needed)
        )

        slack = (
            self._suffix_bounds(probe, candidates, probe_pos, candidate_pos) - n_needed
        )
        return candidates[slack >= 0][np.argsort(-slack[slack >= 0], kind="stable")]

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity with ``probe`` meets the threshold."""
        in_probe = np.zeros(self._n_ranks, bool)
        in_probe[self._ranks[self._starts[probe] : self._ends[probe]]] = True
        lengths = self._ends[candidates] - self._starts[candidates]
        is_shared = in_probe[self._ranks[ranges(self._starts[candidates], lengths)]]
        return candidates[
            np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])
            >= self._min_overlaps(probe, candidates)
        ]

    def _has_fitting_length(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidates]
        return (
            np.minimum(probe_size, candidate_sizes) * self._below
            >= np.maximum(probe_size, candidate_sizes) * self._above
        )

    def _min_overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        return -(
            -(self._sizes[probe] + self._sizes[candidates])
            * self._above
            // (self._above + self._below)
        )

    def _suffix_bounds(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the suffix overlap between ``probe`` and each candidate.

        Both suffixes are split at the same pivot tokens. Each pair of segments overlaps by at most the shorter length.
        """
        start = self._prefix_ends[probe]
        end = self._ends[probe]
        step = (end - start) // (N_SUFFIX_PIVOTS + 1) + 1
        pivots = np.arange(start + step - 1, end, step)
        probe_splits = np.column_stack(
            [probe_pos, np.tile([*pivots, end], (len(candidates), 1))]
        )
        candidate_pivots = np.searchsorted(
            self._row_and_rank,
            candidates[:, None] * self._n_ranks + self._ranks[pivots],
        )
        candidate_splits = np.column_stack(
            [candidate_pos, candidate_pivots, self._ends[candidates]]
        )
        return np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)


def _find_matching_pairs(
    index: PrefixIndex, probes: np.ndarray, union_find: UnionFind | None
) -> Iterator[tuple[int, int]]:
    for probe in probes:
        if not len(candidates := index.candidates(probe)):
            continue
        if union_find is None:
            matches = index.verified(probe, candidates)
        else:
            # One match connects an entire component, so verify the most likely candidate of each component first.
            best_indices = union_find.apart_from(probe, candidates)
            matches = union_find.connect(
                probe, index.verified(probe, candidates[best_indices])
            )
            remaining = np.delete(candidates, best_indices)
            if len(
                remaining := remaining[
                    union_find.trees[remaining] != union_find.trees[probe]
                ]
            ):
                matches = [
                    *matches,
                    *union_find.connect(probe, index.verified(probe, remaining)),
                ]
        yield from ((probe, match) for match in matches)


def find_links_in_tile(
    tile: pa.Table, threshold: Fraction, all_pairs: bool
) -> pa.Table:
    """Return similar pairs between the tile's ``probe`` sets and its indexed (``host``) sets.

    If ``all_pairs`` is false, return only enough pairs to form the same connected components.
    """
    pairs = np.empty((0, 2), np.int64)
    if len(tile) > 1:
        tile = tile.sort_by([("host", "descending"), ("set_id", "ascending")])
        index = PrefixIndex(tile, np.count_nonzero(tile["host"]), threshold)
        row_pairs = _find_matching_pairs(
            index,
            np.flatnonzero(tile["probe"]),
            None if all_pairs else UnionFind(len(tile)),
        )
        pairs = tile["set_id"].to_numpy()[
            np.fromiter(row_pairs, np.dtype((np.int64, 2)))
        ]
    return pa.table({"set_id": pairs.min(axis=1), "partner_id": pairs.max(axis=1)})
