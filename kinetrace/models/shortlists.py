"""Running top-k nearest neighbours per query row, maintained within a task as it scans cells of training rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kinetrace.operators.matrices import (
    Matrix,
    to_dense,
    map_values,
    row_ranges,
    rows_per_batch,
    to_matrix,
    to_rows,
)

MATCH_SCHEMA = (
    "row_id bigint, neighbour_id bigint, class_no int, cell int, distance double"
)

# Error tolerance for distances computed by matrix multiplication, relative to the squared norms involved.
ROUNDING_TOLERANCE = 1e-12

_MATCH = np.dtype(
    [("neighbour_id", "i8"), ("class_no", "i4"), ("cell", "i4"), ("distance", "f8")]
)
_PAIRS_PER_BATCH = 1 << 20
# Machine epsilon and the smallest normal number for float32.
_SINGLE_STEP, _SINGLE_LEAST = 2.0**-23, 2.0**-126
# The fraction of variance that PCA may discard, and the query and training rows per feature needed to justify it.
_MINOR_VARIANCE, _SCREENED_PER_FEATURE = 0.02, 8
# Query and training rows per pruning tile, sized so that their products fit in the CPU cache.
_TILE_PROBES, _TILE_MEMBERS = 256, 512
# Ranking one pair costs about as much as this many dot products over all features.
_PRODUCTS_PER_RANKING = 128


class Shortlists:
    """Tracks the ``k`` nearest training rows seen so far for each of ``queries``, breaking ties by lowest id.

    If ``queries`` has a ``reach`` column, it is used as the search radius to prune training rows.
    """

    def __init__(self, queries: pa.Table, k: int) -> None:
        self._ids = queries["row_id"].to_numpy()
        self._vectors = to_rows(queries["features"])
        self._best = np.zeros((len(queries), k), _MATCH)
        self._best["distance"] = np.inf
        self._limit = (
            queries["reach"].to_numpy()
            if "reach" in queries.column_names
            else np.full(len(queries), np.inf)
        )
        values = (
            self._vectors
            if isinstance(self._vectors, np.ndarray)
            else self._vectors.values
        )
        self._extent = max(values.max(initial=0), -values.min(initial=0))

    @property
    def reach(self) -> np.ndarray:
        """Upper bound on the distance from each query to its k-th nearest neighbour."""
        return self._best["distance"][:, -1].copy()

    def meet(
        self, train_rows: pa.Table, queries: np.ndarray | None = None
    ) -> "Shortlists":
        """Update the neighbours of the query indices ``queries`` (all by default) with ``train_rows``."""
        queries = np.arange(len(self._ids)) if queries is None else queries
        step = rows_per_batch(self._vectors.shape[1])
        for part in row_ranges(len(train_rows) if len(queries) else 0, step):
            batch = train_rows[part]
            train_vectors = to_matrix(batch["features"])
            records = np.zeros(len(batch), _MATCH)
            for name in _MATCH.names[:-1]:
                records[name] = batch[name].to_numpy()
            if len(remaining := self._screen(queries, train_vectors, records)):
                for query_idx, train_idx in self._candidates(remaining, train_vectors):
                    self._rank(query_idx, train_idx, train_vectors, records)
        return self

    def matches(self) -> pa.Table:
        """Return one row per (query, neighbour) pair."""
        query, rank = np.nonzero(self._best["distance"] < np.inf)
        return pa.table(
            {
                "row_id": self._ids[query],
                **{name: self._best[name][query, rank] for name in _MATCH.names},
            }
        )

    def _screen(
        self, queries: np.ndarray, train_vectors: np.ndarray, records: np.ndarray
    ) -> np.ndarray:
        """Update the queries for which PCA prunes all but a few ``train_vectors``, and return the other queries."""
        (count, width), radius = train_vectors.shape, np.minimum(
            self._limit[queries], self._best["distance"][queries, -1]
        )
        scale = max(self._extent, train_vectors.max(), -train_vectors.min()) or 1.0
        bounded = np.flatnonzero(radius / scale < 2 * np.sqrt(width))
        if min(len(bounded), count) < _SCREENED_PER_FEATURE * width:
            return queries
        axes = _PrincipalAxes(train_vectors, scale)
        is_resolved = np.zeros(len(queries), bool)
        max_candidates = max(count // _PRODUCTS_PER_RANKING, 4 * self._best.shape[1])
        for batch in (
            bounded[part]
            for part in row_ranges(
                len(bounded), min(_TILE_PROBES, rows_per_batch(count))
            )
        ):
            query_idx, train_idx = axes.pairs_within(
                to_dense(self._vectors[queries[batch]]), radius[batch]
            )
            is_resolved[batch] = within_limit = (
                np.bincount(query_idx, minlength=len(batch)) <= max_candidates
            )
            if len(selected := np.flatnonzero(within_limit[query_idx])):
                self._rank(
                    queries[batch[query_idx[selected]]],
                    train_idx[selected],
                    train_vectors,
                    records,
                )
            if within_limit.mean() < 0.5:
                break
        return queries[~is_resolved]

    def _candidates(
        self, queries: np.ndarray, train_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, training row) index pairs that may be close enough to change the query's top k.

        A float32 matrix product minus its worst-case rounding error gives a lower bound on each squared distance.
        """
        (count, width), k = train_vectors.shape, self._best.shape[1]
        scale = max(self._extent, np.abs(train_vectors).max()) or 1.0
        error = 2 * (width + 8) * _SINGLE_STEP
        centre = train_vectors.mean(axis=0)
        train_terms = np.empty((width + 1, count), np.float32)
        train_terms[:-1] = ((centre - train_vectors) / scale).T
        train_sq_norms = np.einsum(
            "ij,ij->j", train_terms[:-1], train_terms[:-1], dtype=float
        )
        train_terms[-1] = train_sq_norms * (1 - error) / 2
        step = min(
            max(64, _PAIRS_PER_BATCH // count), rows_per_batch(width), len(queries)
        )
        vectors = np.ones((step, width + 1), np.float32)
        products = np.empty((step, count), np.float32)
        for batch in (queries[part] for part in row_ranges(len(queries), step)):
            vectors[: len(batch), :-1] = centred = (
                to_dense(self._vectors[batch]) - centre
            ) / scale
            approx = np.matmul(
                vectors[: len(batch)], train_terms, out=products[: len(batch)]
            )
            sq_norms = np.vecdot(centred, centred)
            slack = 4 * width * _SINGLE_LEAST
            radius = (
                np.minimum(self._limit[batch], self._best["distance"][batch, -1])
                / scale
            )
            bound = (
                np.square(radius) * (1 + error) - sq_norms * (1 - error)
            ) / 2 + slack
            hits = np.flatnonzero(approx.min(axis=1) <= bound)
            approx = approx if len(hits) == len(batch) else approx[hits]
            bound = bound[hits].astype(np.float32)
            is_candidate = approx <= bound[:, None]
            if count > k and np.count_nonzero(is_candidate) > 4 * k * len(batch):
                cutoff = (
                    np.partition(approx, k - 1)[:, k - 1]
                    + error * (sq_norms[hits] + train_sq_norms.max())
                    + slack
                )
                is_candidate &= approx <= cutoff.astype(np.float32)[:, None]
            query_idx, train_idx = np.divmod(np.flatnonzero(is_candidate), count)
            if len(query_idx):
                yield batch[hits[query_idx]], train_idx

    def _rank(
        self,
        query_idx: np.ndarray,
        train_idx: np.ndarray,
        train_vectors: np.ndarray,
        records: np.ndarray,
    ) -> None:
        """Compute exact distances for the candidate pairs and merge them into each query's top k."""
        candidates = records[train_idx]
        queries = np.unique(query_idx)
        k = self._best.shape[1]
        for part in row_ranges(len(candidates), rows_per_batch(train_vectors.shape[1])):
            candidates["distance"][part] = np.linalg.norm(
                to_dense(self._vectors[query_idx[part]])
                - train_vectors[train_idx[part]],
                axis=1,
            )
        merged = np.concatenate([self._best[queries].ravel(), candidates])
        groups = np.append(queries.repeat(k), query_idx)
        order = np.lexsort((merged["neighbour_id"], merged["distance"], groups))
        self._best[queries] = merged[
            order[groups[order].searchsorted(queries)[:, None] + np.arange(k)]
        ]


class _PrincipalAxes:
    """Training vectors represented by their leading principal components and the norm of the residual.

    Distance in this space is a lower bound on the true distance and needs a smaller matrix product to compute.
    """

    def __init__(self, train_vectors: np.ndarray, scale: float) -> None:
        self._centre = train_vectors.mean(axis=0)
        self._scale = scale
        centred = (train_vectors - self._centre) / scale
        variances, axes = np.linalg.eigh(centred.T @ centred)
        self._axes = axes[:, variances.cumsum() > _MINOR_VARIANCE * variances.sum()]
        self._error = 2 * (len(axes) + 8) * _SINGLE_STEP
        self._slack = 4 * (len(axes) + 8) * _SINGLE_LEAST
        coordinates, sq_norms = self._project(centred)
        terms = np.vstack(
            [
                -2 * coordinates.T,
                sq_norms * (1 - self._error),
                np.ones(len(train_vectors)),
            ]
        )
        self._tiles = [
            terms[:, part].astype(np.float32, "C")
            for part in row_ranges(len(train_vectors), _TILE_MEMBERS)
        ]

    def pairs_within(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return the (query, training row) index pairs that may lie within ``radius``, allowing for rounding error."""
        coordinates, sq_norms = self._project((vectors - self._centre) / self._scale)
        excess = (
            sq_norms * (1 - self._error)
            - np.square(radius / self._scale) * (1 + self._error)
            - self._slack
        )
        terms = np.column_stack([coordinates, np.ones(len(vectors)), excess]).astype(
            np.float32
        )
        pairs = []
        for tile_idx, tile in enumerate(self._tiles):
            query_idx, train_idx = np.divmod(
                _sparse_flatnonzero(terms @ tile <= 0), tile.shape[1]
            )
            pairs.append((query_idx, train_idx + tile_idx * _TILE_MEMBERS))
        return np.concatenate(pairs, axis=1)

    def _project(self, centred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = centred @ self._axes
        sq_norms = np.vecdot(centred, centred)
        residual_norms = np.sqrt(
            np.maximum(
                sq_norms * (1 + ROUNDING_TOLERANCE) - np.vecdot(projected, projected), 0
            )
        )
        return np.column_stack([projected, residual_norms]), sq_norms


def squared_lengths(vectors: Matrix) -> np.ndarray:
    """Return the squared L2 norm of each vector as a column."""
    return map_values(np.square, vectors) @ np.ones((vectors.shape[1], 1))


def squared_distances(vectors: Matrix, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances by matrix multiplication, which is subject to rounding error."""
    sq_distances = (
        vectors @ (-2 * others.T) + squared_lengths(others).T + squared_lengths(vectors)
    )
    return np.maximum(sq_distances, 0, out=sq_distances)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero(mask)`` by bit-packing the mask and scanning eight elements at a time."""
    packed = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed > 0)
    bits = np.flatnonzero(np.unpackbits(packed[nonzero_bytes]).view(bool))
    return nonzero_bytes[bits >> 3] << 3 | bits & 7
