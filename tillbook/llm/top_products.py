"""Exact top-k inner product search over norm buckets (LEMP: Teflioudi et al., 2015).

An inner product equals |q| |p| cos(q, p). Vectors are sorted and split into buckets of similar
norm, which each query scans in descending order. A query's *threshold* (the `floor` column) is its
k-th best score so far. Dividing it by |q| and the bucket's largest |p| gives the minimum cosine
similarity that a vector in the bucket needs to improve the result:

- If it exceeds 1, this bucket and all remaining ones are skipped.
- *Length pruning* keeps only vectors with a large enough norm.
- *Coordinate pruning* keeps only vectors whose direction is close enough to the query's in the
  query's largest coordinates. It is used when the cosine is high enough to make it cheaper.

The remaining candidates are verified by computing their inner products. Consecutive buckets form
segments, and each task searches one segment for one block of queries. Segments are processed in
rounds of increasing size; between rounds, thresholds are raised and finished queries are filtered
out. Nothing is broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from tillbook.llm.corpus import deduplicate_by_key, settle
from tillbook.operators.ordering import with_row_number
from tillbook.sources.inline import inline_values
from tillbook.sources.scratch import release, retain, scratch_scope

SEGMENT_VECTORS = 8192
BLOCK_QUERIES = 2048
BUCKET_VECTORS = 1024
# Once it has the minimum size, a bucket ends where norms fall below this fraction of its largest.
BUCKET_SPREAD, BUCKET_MINIMUM = 0.9, 32
FOCUS_COORDINATES = 4
# Approximate cost of a random-access inner product relative to one in a matrix multiplication.
SCATTER_COST = 16
# Relative tolerance applied to bounds so that rounding errors never prune a valid result.
_TOLERANCE = 1e-7


@scratch_scope()
def top_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, exclude_own: bool = True
) -> DataFrame:
    """Return the top `k` inner products per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `vector`. Scores are exact longs if both hold integer vectors,
    and doubles otherwise. Ties are broken by ascending `vec_id`. If there are fewer than `k`
    candidates, all are returned. `exclude_own` excludes the vector with the query's own id.

    Vectors with fewer dimensions are zero-padded, and rows are deduplicated by id. A row is dropped
    if its id or vector is null, a component is null or non-finite, or its squared norm would
    overflow the score type. Other columns are ignored. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = settle(
        _select_valid_vectors(queries, score_type).withColumnRenamed(
            "vec_id", "query_id"
        )
    )
    vectors = with_row_number(
        _select_valid_vectors(vectors, score_type),
        [F.desc("norm"), "vec_id"],
        "place",
        start=0,
    )
    vectors = vectors.withColumn(
        "segment", F.expr(f"place div {SEGMENT_VECTORS}")
    ).drop("place")

    schema = f"query_id long, rank int, vec_id long, score {score_type}"
    top_k = inline_values(queries.sparkSession, [], schema)
    first_segment = 0
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    while True:
        round_vectors = vectors.filter(
            F.col("segment").between(first_segment, 8 * first_segment)
        )
        max_norm, last_segment = round_vectors.agg(
            F.max("norm"), F.max("segment")
        ).first()
        if last_segment is None:
            break
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        can_improve = F.col("norm") * max_norm * (1 + _TOLERANCE) >= F.col("floor")
        active = queries.join(thresholds, "query_id", "left").filter(
            can_improve | F.isnull("floor")
        )
        if not (n_queries := active.count()):
            break
        matches = _search_segments(
            active,
            n_queries,
            round_vectors,
            (first_segment, last_segment),
            k,
            exclude_own,
        )
        ranked = matches.union(top_k.drop("rank")).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        previous_top_k = top_k
        top_k = settle(ranked.filter(F.col("rank") <= k).select(*top_k.columns))
        release(previous_top_k)
        first_segment = last_segment + 1
    return retain(top_k)


def _select_valid_vectors(rows: DataFrame, kind: str) -> DataFrame:
    """Return `vec_id`, `vector` and `norm` for valid rows, deduplicated by id.

    Invalid components produce a null, infinite or NaN norm, which the filter rejects.
    """
    rows = rows.selectExpr("bigint(vec_id)", f"CAST(vector AS array<{kind}>)")
    sum_of_squares = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    norm_limit = math.sqrt(2**63 if kind == "long" else np.finfo(float).max) * (
        1 - _TOLERANCE
    )
    with_norms = rows.selectExpr("*", f"sqrt({sum_of_squares}) AS norm")
    return deduplicate_by_key(with_norms.filter(F.col("norm") < norm_limit), "vec_id")


def _search_segments(
    queries: DataFrame,
    n_queries: int,
    vectors: DataFrame,
    segment_range: tuple[int, int],
    k: int,
    exclude_own: bool,
) -> DataFrame:
    """Return each query's top `k` matches per segment that meet its score threshold."""
    n_blocks, (first_segment, last_segment) = (
        math.ceil(n_queries / BLOCK_QUERIES),
        segment_range,
    )
    queries = queries.selectExpr(
        "*",
        f"pmod(hash(query_id), {n_blocks}) AS block",
        f"explode(sequence({first_segment}L, {last_segment}L)) AS segment",
    )
    vectors = vectors.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
    tiles = queries.groupBy("block", "segment").cogroup(
        vectors.groupBy("block", "segment")
    )
    schema = f"query_id long, vec_id long, score {dict(queries.dtypes)['floor']}"
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, exclude_own), schema
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    norms: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, key: str, n_dims: int) -> "_Vectors":
        values = pc.list_flatten(rows["vector"]).to_numpy()
        matrix = np.zeros((len(rows), n_dims), values.dtype)
        matrix[
            np.arange(n_dims) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        ] = values
        return cls(rows[key].to_numpy(), rows["norm"].to_numpy(), matrix)

    def take(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[rows], self.norms[rows], self.matrix[rows])

    def directions(self) -> np.ndarray:
        return self.matrix / np.where(self.norms > 0, self.norms, 1)[:, None]


def _search_tile(
    query_table: pa.Table, vector_table: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    dims = [
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (query_table, vector_table)
    ]
    queries = _Vectors.of(query_table, "query_id", max(dims))
    vectors = _Vectors.of(
        vector_table.sort_by([("norm", "descending")]), "vec_id", max(dims)
    )
    min_score = (
        np.iinfo(np.int64).min
        if pa.types.is_integer(query_table["floor"].type)
        else -np.inf
    )
    thresholds = query_table["floor"].fill_null(min_score).to_numpy().copy()

    top_k = np.zeros(0, np.int64), np.zeros(0, np.int64), thresholds[:0]
    for bucket in _buckets(vectors):
        active = np.flatnonzero(
            queries.norms * bucket.norms[0] * (1 + _TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        rows, ids, scores = _scan(
            queries.take(active), thresholds[active], bucket, k + exclude_own
        )
        is_eligible = (ids != queries.ids[active[rows]]) | (not exclude_own)
        matches = active[rows[is_eligible]], ids[is_eligible], scores[is_eligible]
        rows, ids, scores = map(np.concatenate, zip(top_k, matches))
        order = np.lexsort((ids, -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_indices = order[rank < k]
        kth = order[rank == k - 1]
        top_k, thresholds[rows[kth]] = (
            rows[top_indices],
            ids[top_indices],
            scores[top_indices],
        ), scores[kth]
    return pa.table(
        {"query_id": queries.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _buckets(vectors: _Vectors) -> Iterator[_Vectors]:
    start = 0
    while start < len(vectors.ids):
        cutoff_index = np.searchsorted(
            -vectors.norms, -BUCKET_SPREAD * vectors.norms[start], "right"
        )
        stop = min(max(cutoff_index, start + BUCKET_MINIMUM), start + BUCKET_VECTORS)
        yield vectors.take(slice(start, stop))
        start = stop


def _scan(
    queries: _Vectors, thresholds: np.ndarray, bucket: _Vectors, k: int
) -> Iterator[np.ndarray]:
    """Return the query row, `vec_id` and score of matches that meet the thresholds.

    Includes each query's top `k` such matches in the bucket, and possibly more.
    """
    # A threshold of 0 or less disables pruning by both norm and direction.
    min_norms = np.zeros(len(thresholds))
    np.divide(
        thresholds * (1 - _TOLERANCE),
        queries.norms,
        out=min_norms,
        where=thresholds > 0,
    )
    prefix_sizes = np.searchsorted(-bucket.norms, -min_norms, "right")
    min_cosines = np.where(
        min_norms > 0, np.minimum(min_norms / (bucket.norms[0] or 1), 1), -1
    )

    index = _CoordinateIndex(queries, min_cosines, bucket)
    use_coordinate_pruning = index.sizes * SCATTER_COST < prefix_sizes
    rows, columns = index.candidates(np.flatnonzero(use_coordinate_pruning))
    scores = np.zeros(len(rows), thresholds.dtype)
    for query_coords, vector_coords in zip(queries.matrix.T, bucket.matrix.T):
        scores += query_coords[rows] * vector_coords[columns]
    meets_threshold = scores >= thresholds[rows]
    coordinate_matches = (
        rows[meets_threshold],
        bucket.ids[columns[meets_threshold]],
        scores[meets_threshold],
    )

    remaining_rows = np.flatnonzero(~use_coordinate_pruning)
    prefix = bucket.take(
        np.argsort(bucket.ids[: prefix_sizes[remaining_rows].max(initial=0)])
    )
    products = _inner_products(queries.take(remaining_rows), prefix)
    rows, columns = np.nonzero(_top_k_mask(products, thresholds[remaining_rows], k))
    length_matches = remaining_rows[rows], prefix.ids[columns], products[rows, columns]
    return map(np.concatenate, zip(coordinate_matches, length_matches))


class _CoordinateIndex:
    """Per-coordinate sorted index of a bucket's unit vectors, with a scan range for each query.

    If a vector is within a given angle of the query, their angles to any axis differ by at most
    that much. This bounds each focus coordinate. `sizes` holds the number of vectors in each
    query's narrowest range.
    """

    def __init__(self, queries: _Vectors, min_cosines: np.ndarray, bucket: _Vectors):
        directions = queries.directions()
        self._units = bucket.directions()
        self._focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        angles = np.arccos(np.take_along_axis(directions, self._focus, 1).clip(-1, 1))
        max_deviation = np.arccos(min_cosines)[:, None] + math.sqrt(_TOLERANCE)
        self._low = np.cos(np.minimum(angles + max_deviation, np.pi)) - _TOLERANCE
        self._high = np.cos(np.maximum(angles - max_deviation, 0)) + _TOLERANCE

        # Concatenate the sorted lists, shifting each so that their value ranges don't overlap.
        order = np.argsort(self._units.T)
        shifts = 4.0 * np.arange(len(order))
        values = (np.take_along_axis(self._units.T, order, 1) + shifts[:, None]).ravel()
        starts, stops = np.searchsorted(
            values, shifts[self._focus] + [self._low, self._high]
        )
        narrowest = np.arange(len(starts)), (stops - starts).argmin(axis=1)
        self._order = order.ravel()
        self._starts = starts[narrowest]
        self.sizes = (stops - starts)[narrowest]

    def candidates(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and bucket row indices for pairs within all focus coordinate bounds."""
        columns = self._order[concat_ranges(self._starts[rows], self.sizes[rows])]
        rows = rows[parent_indices(sizes_to_offsets(self.sizes[rows]))]
        values = self._units[columns[:, None], self._focus[rows]]
        in_bounds = ((values >= self._low[rows]) & (values <= self._high[rows])).all(
            axis=1
        )
        return rows[in_bounds], columns[in_bounds]


def _inner_products(queries: _Vectors, vectors: _Vectors) -> np.ndarray:
    """Compute all pairwise inner products. Integers use much faster float64 math when exact."""
    if queries.norms.max(initial=0) * vectors.norms.max(initial=0) >= 2**52:
        return queries.matrix @ vectors.matrix.T
    products = queries.matrix.astype(float) @ vectors.matrix.astype(float).T
    return products.astype(queries.matrix.dtype, copy=False)


def _top_k_mask(products: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top `k` scores that meet its threshold.

    Ties favor earlier columns.
    """
    mask = products >= thresholds[:, None]
    exceeds_k = np.count_nonzero(mask, axis=1) > k
    if exceeds_k.any():
        products = products[exceeds_k]
        kth_score = np.partition(products, -k, axis=1)[:, -k, None]
        is_tied = products == kth_score
        mask[exceeds_k] = (products > kth_score) | (
            is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
        )
    return mask
