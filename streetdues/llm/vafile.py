"""Vector-approximation file (VA-file; Weber, Schek and Blott, 1998) for exact maximum inner product search.

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell in each
dimension. The cells give an upper bound on its score for any query (a lower bound on its distance).
A search scans the approximations, then reads exact vectors in descending order of upper bound, stopping
once all remaining bounds are below the k-th best score.

File layout: a header (rows, dimensions), the IDs, the minimum and maximum of each cell, the approximations
(one byte per component), and the exact vectors as 64-bit integers, which are read one page at a time.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

CELLS = 256

_HEADER = struct.Struct("<II")
_PAGE_ROWS = 16
_LONG = np.iinfo(np.int64)


def encode_segment(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    """Serialize a matrix of integer vectors and their IDs as a VA-file segment."""
    n_rows, dimensions = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    rank_to_cell = np.arange(n_rows) * min(CELLS, n_rows) // n_rows
    cells = np.empty(vectors.shape, np.uint8)
    np.put_along_axis(cells, order, rank_to_cell[:, None], axis=0)
    ranked = np.take_along_axis(vectors, order, axis=0)
    edges = np.searchsorted(rank_to_cell, np.arange(rank_to_cell[-1] + 2))
    sections = [
        array.astype("<i8").tobytes()
        for array in (ids, ranked[edges[:-1]], ranked[edges[1:] - 1], vectors)
    ]
    return b"".join(
        (_HEADER.pack(n_rows, dimensions), *sections[:3], cells.tobytes(), sections[3])
    )


@dataclass
class TopKAccumulator:
    """Running top ``k`` scores for a query, with ties broken by the smaller ID."""

    k: int
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def bar(self) -> float:
        """Pruning threshold: the k-th best score, or ``-inf`` until there are ``k`` results."""
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate((self.ids, ids))
        scores = np.concatenate((self.scores, scores))
        top_indices = np.lexsort((ids, ~scores))[: self.k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class Segment:
    """VA-file segment reader that loads approximations eagerly and pages of exact vectors on demand."""

    def __init__(self, source: pa.NativeFile) -> None:
        n_rows, self.dimensions = _HEADER.unpack(source.read(_HEADER.size))

        def read_matrix(row_count: int, dtype: str) -> np.ndarray:
            content = source.read(
                row_count * self.dimensions * np.dtype(dtype).itemsize
            )
            return np.frombuffer(content, dtype).reshape(row_count, self.dimensions)

        self.ids = np.frombuffer(source.read(8 * n_rows), "<i8")
        cell_min, cell_max = (
            read_matrix(min(CELLS, n_rows), "<i8").astype(float) for _ in range(2)
        )
        cells = read_matrix(n_rows, "u1")
        # Widen the cells slightly to keep the bounds valid under floating-point rounding.
        tolerance = (
            (self.dimensions + 4)
            * np.finfo(float).eps
            * np.maximum(abs(cell_min), abs(cell_max))
        )
        self._centres = np.take_along_axis((cell_min + cell_max) / 2, cells, axis=0)
        self._radii = np.take_along_axis(
            (cell_max - cell_min) / 2 + tolerance, cells, axis=0
        )
        self._largest = np.maximum(abs(cell_min), abs(cell_max)).max(axis=0)
        self._source = source
        self._exact_start = source.tell()
        self._exact = np.empty((n_rows, self.dimensions), np.int64)
        self.pages_read = np.zeros(-(-n_rows // _PAGE_ROWS), bool)

    def search(
        self,
        queries: np.ndarray,
        excluded_ids: list[int | None],
        results: list[TopKAccumulator],
    ) -> None:
        """Update each query's top-k results in place, skipping rows that match its entry in ``excluded_ids``."""
        estimates = queries @ self._centres.T
        errors = abs(queries.astype(float)) @ self._radii.T
        for query, excluded_id, top_k, estimate, error in zip(
            queries, excluded_ids, results, estimates, errors
        ):
            upper_bounds = np.maximum(estimate + error, _LONG.min)
            rows = np.flatnonzero(upper_bounds >= top_k.bar)
            rows = rows[self.ids[rows] != excluded_id]
            if len(rows) > top_k.k:
                lower_bounds = np.minimum(estimate[rows] - error[rows], _LONG.max)
                rows = rows[
                    upper_bounds[rows] >= np.partition(lower_bounds, -top_k.k)[-top_k.k]
                ]
            rows = rows[np.argsort(-upper_bounds[rows], kind="stable")]
            batch_size = top_k.k
            while len(rows) and upper_bounds[rows[0]] >= top_k.bar:
                top_k.offer(
                    self.ids[rows[:batch_size]], self._scores(rows[:batch_size], query)
                )
                rows = rows[batch_size:][upper_bounds[rows[batch_size:]] >= top_k.bar]
                batch_size = 2 * batch_size

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        pages = np.unique(rows // _PAGE_ROWS)
        for page in pages[~self.pages_read[pages]].tolist():
            target = self._exact[page * _PAGE_ROWS : (page + 1) * _PAGE_ROWS]
            content = self._source.read_at(
                target.nbytes,
                self._exact_start + 8 * self.dimensions * _PAGE_ROWS * page,
            )
            target[:] = np.frombuffer(content, "<i8").reshape(target.shape)
        self.pages_read[pages] = True
        if self._largest @ abs(query.astype(float)) < 2.0**62:
            return self._exact[rows] @ query
        return (
            (self._exact[rows].astype(object) @ query.astype(object))
            .clip(_LONG.min, _LONG.max)
            .astype(np.int64)
        )
