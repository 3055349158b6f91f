"""Executor-side embedding search: encode vectors, filter each tile by quantized codes, and verify candidate pairs."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched
from math import acos, ceil, log, log2, pi, sqrt
from typing import Self

import numpy as np
import pyarrow as pa

from readingpacks.llm.binary_codes import QuantizedVectors, random_rotation
from readingpacks.llm.linking import UnionFind

TILE_KEYS = ["band", "bucket", "low_part", "high_part"]
NO_BALL = NO_BUCKET = -1

_ROWS_PER_PRODUCT = 128
_SIDES_PER_PRODUCT = 1 << 22
# Grid searched on a sample: how far to shift the origin towards the sample mean, and the fraction to leave in the core.
_ORIGIN_SHARES = (0.5, 0.75, 1)
_CORE_SHARES = (0.05, 0.1, 0.2)
_ROWS_TO_TRY = 256
# Shuffling a vector to one more bucket costs about as much as screening this many pairs.
_PAIRS_PER_SEAT = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a cosine similarity search using random hyperplane LSH.

    The LSH bands and the quantization bounds may each miss a matching pair with ``miss_probability``.

    A *ball* contains the vectors within half the threshold angle of one of the ``centres``. By the triangle inequality
    they all match one another, so their pairs are counted without being compared.

    Vectors with a common direction lie on the same side of most hyperplanes through zero. In that case they are first
    hashed into up to ``n_centred_bands``, whose hyperplanes pass through an ``origin`` among them. Relative to that
    origin, a matching pair's angle is bounded by the distance of its farther vector, so each vector's distance
    determines how many of these bands it needs. Vectors within ``core_radius`` would need more than are available, so
    they are hashed into all of them and also compared with one another in the ``n_plain_bands``.
    """

    threshold: float
    miss_probability: float
    bits_per_band: int
    n_plain_bands: int
    seed: int
    centres: tuple[np.ndarray, ...] = ()
    n_centred_bands: int = 0
    origin: tuple[float, ...] = ()
    core_radius: float = np.inf

    @classmethod
    def with_buckets(
        cls, n_buckets: float, threshold: float, miss_probability: float, seed: int
    ) -> Self:
        """Create a config with enough bits for ``n_buckets`` and enough bands to meet ``miss_probability``."""
        config = cls(
            threshold, miss_probability, ceil(log2(max(n_buckets, 4))), 0, seed
        )
        return replace(config, n_plain_bands=int(config._bands_for(acos(threshold))))

    @property
    def n_bands(self) -> int:
        """The total number of centred and plain bands."""
        return self.n_centred_bands + self.n_plain_bands

    def with_origin(self, sample: pa.RecordBatch, n_vectors: int) -> Self:
        """Choose the origin and core radius, if any, with the lowest cost for ``n_vectors`` based on ``sample``."""
        vectors = max(
            (vectors for _, vectors in _group_by_dimension(sample)),
            key=len,
            default=np.empty((0, 0)),
        )
        if (
            len(
                vectors := vectors[self._first_balls(vectors) == NO_BALL][:_ROWS_TO_TRY]
            )
            < 2
        ):
            return self
        configs = [self]
        for origin in np.outer(_ORIGIN_SHARES, vectors.mean(axis=0)):
            for radius in np.quantile(
                np.linalg.norm(vectors - origin, axis=1), _CORE_SHARES
            ):
                if radius > self._chord:
                    n_bands = int(self._bands_for(np.arcsin(self._chord / radius)))
                    configs.append(
                        replace(
                            self,
                            n_centred_bands=n_bands,
                            origin=tuple(origin),
                            core_radius=radius,
                        )
                    )
        return min(configs, key=lambda config: config._cost(vectors, n_vectors))

    def with_balls(self, sample: pa.RecordBatch, min_members: float) -> Self:
        """Create a ball for each near-duplicate cluster with at least ``min_members`` vectors in ``sample``."""
        centres = []
        for _, vectors in _group_by_dimension(sample):
            is_neighbour = self._is_in_ball(vectors @ vectors.T)
            while (sizes := is_neighbour.sum(axis=1)).max() >= min_members:
                is_member = is_neighbour[sizes.argmax()].copy()
                # Prefer the centroid: unsampled members are closer to it than to any sampled member.
                mean = vectors[is_member].sum(axis=0)
                mean /= np.linalg.norm(mean)
                centres.append(
                    mean
                    if self._is_in_ball(vectors[is_member] @ mean).all()
                    else vectors[sizes.argmax()]
                )
                is_neighbour[:, is_member | self._is_in_ball(vectors @ centres[-1])] = (
                    False
                )
        return replace(self, centres=tuple(centres))

    def with_more_balls(self, centres: Iterable[np.ndarray]) -> Self:
        """Add a ball around each unit vector in ``centres`` in order, skipping any already inside a ball."""
        config = self
        for centre in centres:
            if config._first_balls(centre[None])[0] == NO_BALL:
                config = replace(config, centres=(*config.centres, centre))
        return config

    def with_one_band(self) -> Self:
        """Return a config with one band of the same type as the first. It has low recall but reveals dense regions."""
        n_centred = min(self.n_centred_bands, 1)
        return replace(self, n_centred_bands=n_centred, n_plain_bands=1 - n_centred)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each vector's code, ``buckets`` and ``ball``. Vectors of different dimensions never share a bucket."""
        transforms = {}
        step = max(_SIDES_PER_PRODUCT // (self.n_bands * self.bits_per_band), 1)
        chunks = (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        )
        for rows, vectors in (
            group for chunk in chunks for group in _group_by_dimension(chunk)
        ):
            if (dim := vectors.shape[1]) not in transforms:
                rng = np.random.default_rng([self.seed, dim])
                planes = rng.standard_normal((dim, self.n_bands * self.bits_per_band))
                transforms[dim] = planes, random_rotation(dim, rng)
            planes, rotation = transforms[dim]
            buckets = self._buckets(vectors, planes).ravel()
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * self.n_bands
            assignments = {
                "buckets": pa.ListArray.from_arrays(offsets, buckets),
                "ball": self._first_balls(vectors),
            }
            codes = QuantizedVectors.of(
                vectors @ rotation, rows["vec_id"].to_numpy()
            ).pack()
            yield pa.record_batch(
                dict(zip(rows.schema.names, rows.columns)) | codes | assignments
            )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the tile assignments of vectors that appear in at least one candidate pair."""
        tile = _sort_tile(tile)
        is_candidate = np.zeros(len(tile), bool)
        for row, others in self._doubtful_pairs(tile):
            is_candidate[row] = is_candidate[others] = True
        return tile.select([*TILE_KEYS, "part", "vec_id"]).filter(is_candidate)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact cosine similarity, skipping pairs that share a bucket in an earlier band.

        Each match adds the other vector's ``n_copies`` to a vector's ``n_links``.
        """
        tile = _sort_tile(tile)
        ids = tile["vec_id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        earlier_buckets = _to_matrix(tile["buckets"].combine_chunks())[
            :, : tile["band"][0].as_py()
        ]
        vectors = _rescale_embeddings(tile["embedding"].combine_chunks())
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        union_find = UnionFind(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        neighbours = [None] * len(tile)
        for row, others in self._doubtful_pairs(tile):
            others = others[
                (earlier_buckets[others] != earlier_buckets[row]).all(axis=1)
            ]
            cosines = np.einsum("ij,j->i", vectors[others], vectors[row]) / np.sqrt(
                sq_norms[others] * sq_norms[row]
            )
            if len(matches := others[cosines >= self.threshold]):
                n_links[row] += n_copies[matches].sum()
                n_links[matches] += n_copies[row]
                neighbours[row] = ids[union_find.connect(row, matches)]
        result = pa.table(
            {
                "vec_id": ids,
                "n_links": n_links,
                "partners": pa.array(neighbours, pa.list_(pa.int64())),
            }
        )
        return result.filter(n_links > 0)

    @property
    def _chord(self) -> float:
        return sqrt(2 - 2 * self.threshold)

    def _bands_for(self, angles: float | np.ndarray) -> np.ndarray:
        p_collision = np.minimum((1 - angles / pi) ** self.bits_per_band, 1 - 1e-12)
        return np.ceil(log(self.miss_probability) / np.log1p(-p_collision))

    def _centred(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vectors relative to the origin, and the number of centred and plain bands for each.

        Vectors whose dimension differs from the origin's are not shifted.
        """
        centred = (
            vectors - self.origin if len(self.origin) == vectors.shape[1] else vectors
        )
        distances = np.linalg.norm(centred, axis=1)
        n_centred = self._bands_for(
            np.arcsin(self._chord / distances.clip(self.core_radius))
        )
        return (
            centred,
            n_centred.clip(max=self.n_centred_bands),
            (distances < self.core_radius) * self.n_plain_bands,
        )

    def _buckets(self, vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        centred, n_centred, n_plain = self._centred(vectors)
        centred_planes, plain_planes = np.hsplit(
            planes, [self.n_centred_bands * self.bits_per_band]
        )
        sign_bits = np.hstack(
            [centred @ centred_planes > 0, vectors @ plain_planes > 0]
        )
        buckets = sign_bits.reshape(len(vectors), self.n_bands, -1) @ (
            1 << np.arange(self.bits_per_band)
        )
        is_assigned = np.arange(self.n_bands) < (n_centred + n_plain)[:, None]
        return np.where(
            is_assigned, buckets + (vectors.shape[1] << self.bits_per_band), NO_BUCKET
        )

    def _cost(self, sample: np.ndarray, n_vectors: int) -> float:
        """Estimate the relative search cost: pairs screened, plus bucket assignments converted to equivalent pairs."""

        def estimate_band_cost(vectors: np.ndarray, n_bands: np.ndarray) -> float:
            directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
                np.finfo(float).tiny
            )
            p_collision = (
                1 - np.arccos((directions @ directions.T).clip(-1, 1)) / pi
            ) ** self.bits_per_band
            n_collisions = (
                np.triu(p_collision * np.minimum.outer(n_bands, n_bands), 1).sum()
                * n_vectors
                / len(sample)
            )
            return n_collisions + _PAIRS_PER_SEAT * n_bands.sum()

        centred, n_centred, n_plain = self._centred(sample)
        return estimate_band_cost(centred, n_centred) + estimate_band_cost(
            sample, n_plain
        )

    def _doubtful_pairs(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield low-part rows with the later high-part rows whose similarity upper bound meets the threshold."""
        codes = QuantizedVectors.unpack(tile)
        parts = tile["part"].to_numpy()
        balls = tile["ball"].to_numpy()
        low_end = np.searchsorted(parts, tile["low_part"][0].as_py(), "right")
        high_start = np.searchsorted(parts, tile["high_part"][0].as_py(), "left")
        for start in range(0, low_end, _ROWS_PER_PRODUCT):
            low = slice(start, min(start + _ROWS_PER_PRODUCT, low_end))
            high = slice(max(start, high_start), None)
            left, right = codes.take(low), codes.take(high)
            upper_bounds = left.estimates(right) + left.margins(
                right, self.threshold, self.miss_probability
            )
            needs_check = (balls[low, None] != balls[high]) | (balls[high] == NO_BALL)
            is_candidate = np.triu(
                (upper_bounds >= self.threshold) & needs_check, start - high.start + 1
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                yield start + row, high.start + np.flatnonzero(is_candidate[row])

    def _is_in_ball(self, cosines: np.ndarray) -> np.ndarray:
        return cosines >= sqrt((1 + self.threshold) / 2) + 1e-9

    def _first_balls(self, vectors: np.ndarray) -> np.ndarray:
        balls = np.full(len(vectors), NO_BALL, np.int32)
        same_dim_balls = (
            ball
            for ball, centre in enumerate(self.centres)
            if len(centre) == vectors.shape[1]
        )
        for ball_batch in batched(same_dim_balls, _ROWS_PER_PRODUCT):
            is_inside = self._is_in_ball(
                vectors @ np.array([self.centres[ball] for ball in ball_batch]).T
            )
            is_new_member = (balls == NO_BALL) & is_inside.any(axis=1)
            balls[is_new_member] = np.take(
                ball_batch, is_inside[is_new_member].argmax(axis=1)
            )
        return balls


def _sort_tile(tile: pa.Table) -> pa.Table:
    return tile.sort_by([("part", "ascending"), ("vec_id", "ascending")])


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """Return float64 rows, each scaled by a power of two so that squaring cannot overflow and cosines are preserved."""
    vectors = _to_matrix(embeddings.cast(pa.list_(pa.float64()), safe=False))
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by ``embedding`` dimension and yield each group with its unit vectors."""
    dims = batch["embedding"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        vectors = _rescale_embeddings(rows["embedding"])
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
