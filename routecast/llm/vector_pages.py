"""Page-level quantisation, bounds scan and top-k refinement for a vector-approximation file. Runs on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAGE_SCHEMA = "page long, ids array<long>, bits int, origin array<long>, step array<long>, cells binary, exact array<long>"
APPROXIMATION_COLUMNS = ("page", "ids", "bits", "origin", "step", "cells")
BOUNDS_SCHEMA = "query_id long, page long, lower double, upper double"
SCORE_SCHEMA = "query_id long, vec_id long, score long"

# Bounds are computed in floating point and widened by this relative tolerance, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9


def build_quantised_page(rows: pa.Table, bits: int) -> pa.Table:
    """Quantise vectors on a uniform grid over each dimension's range. Cell ``c`` starts at ``origin + c * step``."""
    rows = rows.sort_by("vec_id")
    exact = _to_padded_matrix(rows["vector"])
    origin = exact.min(axis=0)
    deltas = (exact - origin).view(np.uint64)
    step = (deltas.max(axis=0) >> np.uint64(bits)) + np.uint64(1)
    cell_bits = np.unpackbits(
        (deltas // step).astype(np.uint8).reshape(-1, 1),
        axis=1,
        count=bits,
        bitorder="little",
    )
    values = (
        rows["page"][0].as_py(),
        rows["vec_id"].to_numpy(),
        np.int32(bits),
        origin,
        step.view(np.int64),
    )
    values += (np.packbits(cell_bits).tobytes(), exact.ravel())
    return pa.table(
        {
            name: [value]
            for name, value in zip((*APPROXIMATION_COLUMNS, "exact"), values)
        }
    )


def scan_bounds(
    queries: pa.Table, pages: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return score bounds for the top ``k`` candidates per query and page.

    Candidates whose upper bound is below the query's k-th highest lower bound are pruned.
    """
    query_ids = queries["query_id"].to_numpy()
    vectors = _to_padded_matrix(queries["vector"])
    empty_bounds = np.empty((len(query_ids), 0))
    page_ids = []
    lower_bounds = [empty_bounds]
    upper_bounds = [empty_bounds]
    for row_index in range(len(pages)):
        page = _Approximation.read(pages, row_index)
        estimates, margins = page.estimate(vectors)
        if skip_own_id:
            estimates[query_ids[:, None] == page.ids] = -np.inf
        num_candidates = min(k, len(page.ids))
        top_estimates = np.partition(estimates, -num_candidates, axis=1)[
            :, -num_candidates:
        ]
        page_ids += [pages["page"][row_index].as_py()] * num_candidates
        lower_bounds.append(top_estimates - margins[:, None])
        upper_bounds.append(top_estimates + margins[:, None])

    lower = np.hstack(lower_bounds)
    upper = np.hstack(upper_bounds)
    thresholds = (
        np.partition(lower, -k, axis=1)[:, [-k]] if len(page_ids) >= k else -np.inf
    )
    rows, cols = np.nonzero((upper >= thresholds) & np.isfinite(upper))
    candidates = (
        query_ids[rows],
        np.array(page_ids, np.int64)[cols],
        lower[rows, cols],
        upper[rows, cols],
    )
    return pa.table(list(candidates), names=["query_id", "page", "lower", "upper"])


def refine_top_k(
    queries: pa.Table, pages: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's exact top ``k`` in one page, among vectors whose upper bound is at least its ``floor``."""
    page = _Approximation.read(pages, 0)
    exact = pages["exact"][0].values.to_numpy().reshape(page.centres.shape)
    vectors = _to_padded_matrix(queries["vector"], exact.shape[1])[:, : exact.shape[1]]
    results = []
    for query_id, threshold, vector in zip(
        queries["query_id"].to_pylist(), queries["floor"].to_pylist(), vectors
    ):
        estimates, margins = page.estimate(vector[None])
        upper = estimates[0] + margins[0]
        candidates = np.flatnonzero(
            (upper >= threshold) & ~(skip_own_id & (page.ids == query_id))
        )
        candidates = candidates[np.argsort(-upper[candidates])]

        top_ids, scores, batch_size = np.empty(0, np.int64), np.empty(0, np.int64), k
        while len(candidates) and (
            len(top_ids) < k or upper[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            top_ids, scores = np.append(top_ids, page.ids[batch]), np.append(
                scores, _exact_scores(exact[batch], vector)
            )
            order = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[order], scores[order]
        results += [(query_id, vec_id, score) for vec_id, score in zip(top_ids, scores)]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 3).T),
        names=["query_id", "vec_id", "score"],
    )


@dataclass(frozen=True)
class _Approximation:
    """A decoded page: each vector's cell centre and the maximum quantisation error per dimension."""

    ids: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def read(cls, pages: pa.Table, row_index: int) -> "_Approximation":
        ids, origin, step = (
            pages[name][row_index].values.to_numpy()
            for name in ("ids", "origin", "step")
        )
        bits = pages["bits"][row_index].as_py()
        step = step.view(np.uint64).astype(np.float64)
        packed = np.frombuffer(pages["cells"][row_index].as_buffer(), np.uint8)
        cell_bits = np.unpackbits(packed, count=len(ids) * len(origin) * bits).reshape(
            len(ids), len(origin), bits
        )
        cells = cell_bits @ (1 << np.arange(bits, dtype=np.uint8))
        half_cell = (step - 1) / 2
        extent = np.abs(origin.astype(np.float64)) + step * 2**bits
        return cls(
            ids,
            origin + cells * step + half_cell,
            half_cell + _ROUNDING_TOLERANCE * extent,
        )

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate scores against the cell centres, and a bound on their absolute error."""
        shared_dims = min(queries.shape[1], len(self.radii))
        queries = queries[:, :shared_dims].astype(np.float64)
        return (
            queries @ self.centres[:, :shared_dims].T,
            np.abs(queries) @ self.radii[:shared_dims],
        )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if np.abs(vectors.astype(np.float64) @ query).max() >= 2.0**63:
        raise OverflowError("a score does not fit in 64 bits; scale the vectors down")
    return vectors @ query
