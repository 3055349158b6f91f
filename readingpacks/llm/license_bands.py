"""Select MinHash bands for the license scan so that every template is retrieved with a target probability.

Any ``SEGMENT_LENGTH`` consecutive shingles of a text are fully contained in one of its windows. That window collides
with the segment in a band unless one of its other shingles has a lower hash. The standard formula gives the collision
probability averaged over all hash functions, but a scan uses a few fixed ones, which may perform poorly on a short
template. The probability is therefore computed for the selected functions, and bands are added until every template
meets the target.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import floor
from random import Random
from typing import NamedTuple

WINDOW, STRIDE = 6, 3
SEGMENT_LENGTH = WINDOW - STRIDE + 1
HASHES_PER_BAND = 2

# Each hash function multiplies 31 bits of a shingle by an odd number and keeps 32 bits, so it cannot overflow a long.
SHINGLE_MASK, HASH_MASK = 2**31 - 1, 2**32 - 1

_CANDIDATES_PER_BAND = 24

Band = tuple[int, ...]


class SegmentMatch(NamedTuple):
    """The shingles of a template segment (``stretch``) and the subset found in a text (``present``)."""

    stretch: frozenset[int]
    present: frozenset[int]

    def collision_probability(self, band: Band) -> float:
        """Return the probability that a window has the same MinHash values as the segment in ``band``.

        The window is assumed to contain the ``present`` shingles plus random others.
        """
        probability = 1.0
        for multiplier in band:
            min_hash, shingle = min(
                ((x & SHINGLE_MASK) * multiplier & HASH_MASK, x) for x in self.stretch
            )
            probability *= (shingle in self.present) * (1 - min_hash / HASH_MASK) ** (
                WINDOW - len(self.present)
            )
        return probability


def generate_segment_matches(
    shingles: Sequence[int], min_containment: float
) -> Iterator[SegmentMatch]:
    """Yield segment matches such that any text matching the template contains at least one.

    The allowed missing shingles are spread over the template's disjoint segments, so at least one segment is missing
    no more than the average.
    """
    length = min(len(shingles), SEGMENT_LENGTH)
    starts = range(0, len(shingles) - length + 1, length)
    max_missing = floor(round((1 - min_containment) * len(shingles), 9)) // len(starts)
    for start in starts:
        segment = frozenset(shingles[start : start + length])
        for present in combinations(
            sorted(segment), max(len(segment) - max_missing, 1)
        ):
            yield SegmentMatch(segment, frozenset(present))


def choose_bands(
    templates: Sequence[Sequence[int]], min_containment: float, miss_probability: float
) -> list[Band]:
    """Greedily select bands from random candidates until no segment match exceeds ``miss_probability``."""
    miss_probs = {
        match: 1.0
        for shingles in sorted(templates)
        for match in generate_segment_matches(shingles, min_containment)
    }
    rng, bands = Random(0), []

    def compute_miss_probs(band: Band) -> dict[SegmentMatch, float]:
        return {
            match: prob * (1 - match.collision_probability(band))
            for match, prob in miss_probs.items()
        }

    while miss_probs:
        candidates = (
            tuple(rng.getrandbits(32) | 1 for _ in range(HASHES_PER_BAND))
            for _ in range(_CANDIDATES_PER_BAND)
        )
        bands.append(
            min(candidates, key=lambda band: sum(compute_miss_probs(band).values()))
        )
        miss_probs = {
            match: prob
            for match, prob in compute_miss_probs(bands[-1]).items()
            if prob > miss_probability
        }
    return bands
