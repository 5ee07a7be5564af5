"""Exact batch maximum inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

1. Vectors are mapped onto a unit sphere where a higher inner product means a shorter distance. Every query and
   candidate is assigned to the cell of its nearest pivot.
2. Each cell is summarized by its count, its radius and the members nearest its pivot. By the triangle inequality,
   these bound the distance from any query in a cell to its nearest neighbours.
3. Neighbouring query cells form groups. A candidate is replicated only to groups whose distance bound it satisfies.
4. Each group is scored by matrix multiplication in tiles of bounded size, and the per-tile top-k results are merged.

The pivots affect performance only, never the result. Clustered vectors are replicated to few groups. No exact bound
can prune uniformly distributed high-dimensional vectors; for those, the join degrades to comparing blocks of queries
against all candidates. Collected and broadcast data is bounded by ``MAX_PIVOTS`` and ``k``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flightmart.llm.tables import bounded_sample, store, materialize_with_row_ids
from flightmart.llm.voronoi import Routes, TileSize, pairwise_distances, plan_routes
from flightmart.sources.scratch import release

MAX_PIVOTS = 1024
MAX_SCORES_PER_BATCH = 2**21
# Squared-norm limits up to which integer inner products are exact in a double and fit in a bigint, respectively.
EXACT_IN_DOUBLE = 2.0**52
MAX_SQUARED_LENGTH = 2.0**62
TILE_KEYS = ("group", "query_slice", "candidate_slice")


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` so scores are exact. Null or non-finite values become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    is_candidate: Column | bool = True,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` must have ``vec_id`` and ``embedding``. The score is the inner product: a bigint for integer vectors,
    otherwise a double. Normalize first for cosine similarity. Ties go to the smaller ``vec_id``. To search one table
    with queries from another, pass their union.

    A query never matches its own row but can match a duplicate of it, and each duplicate gets its own results.
    Rows are excluded if their id, vector or any component is null, or if their squared norm is non-finite or exceeds
    2^62. Shorter vectors are zero-padded. Other columns are ignored. Empty input gives empty output.
    """
    score_type = (
        "long"
        if isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)
        else "double"
    )
    rows = materialize_with_row_ids(
        _filter_valid_vectors(vectors, is_query, F.lit(is_candidate), score_type)
    )
    count, width, max_squared_length = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max("squared_length")
    ).first()
    sphere = _UnitSphereTransform(width or 0, max_squared_length or 1.0)
    sample = (
        bounded_sample(rows, min(math.isqrt(count) + 1, MAX_PIVOTS), "vec_id", "row")
        .select("vector")
        .toArrow()
    )
    pivots = np.unique(sphere.lift_candidates(sample["vector"]), axis=0)

    # Use k + 1 because one candidate may be the query itself. At most this many identical vectors can be in a result.
    limit = k + 1
    # Group identical vectors by a digest, because Spark's per-group limit hangs on array<double> keys.
    hashed = rows.filter("is_candidate").withColumn(
        "digest", F.sha2(F.col("vector").cast("string"), 256)
    )
    capped_candidates = _top_n_per_key(hashed, limit, ["digest"], ["vec_id", "row"])
    queries = store(_assign_cells(rows.filter("is_query"), sphere.lift_queries, pivots))
    candidates = store(_assign_cells(capped_candidates, sphere.lift_candidates, pivots))
    release(rows)

    routes = plan_routes(
        pivots,
        queries.groupBy("cell")
        .agg(F.count("*").alias("count"), F.max("distance").alias("radius"))
        .toArrow(),
        candidates.groupBy("cell")
        .agg(F.count("*").alias("count"), F.max("distance").alias("radius"))
        .toArrow(),
        _top_n_per_key(candidates, limit, ["cell"], ["distance"])
        .select("cell", "distance")
        .toArrow(),
        limit,
        tile,
    )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            tile_queries, tile_candidates.sort_by("vec_id"), sphere, k
        )

    query_tiles, candidate_tiles = replicate_to_tiles(queries, candidates, routes)
    tile_top_k = (
        query_tiles.groupBy(*TILE_KEYS)
        .cogroup(candidate_tiles.groupBy(*TILE_KEYS))
        .applyInArrow(
            search_tile, f"row long, query_id long, vec_id long, score {score_type}"
        )
    )
    return _top_n_per_key(tile_top_k, k, ["row"], [F.desc("score"), "vec_id"]).select(
        "query_id", "rank", "vec_id", "score"
    )


def replicate_to_tiles(
    queries: DataFrame, candidates: DataFrame, routes: Routes
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and candidates to each tile that needs them. Skewed cells are hash-partitioned across tiles."""

    def assign_tiles(rows: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        hash_slice = F.pmod(F.xxhash64("row"), F.col(f"{hash_col}s")).alias(hash_col)
        replica_slices = F.explode(
            F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)
        ).alias(replica_col)
        return rows.select(
            "group", hash_slice, replica_slices, "row", "vec_id", "vector"
        )

    query_routes, candidate_routes = (
        F.broadcast(queries.sparkSession.createDataFrame(table)) for table in routes
    )
    reachable = candidates.join(candidate_routes, "cell").filter(
        F.col("distance") >= F.col("least_distance")
    )
    return (
        assign_tiles(
            queries.join(query_routes, "cell"), "query_slice", "candidate_slice"
        ),
        assign_tiles(reachable, "candidate_slice", "query_slice"),
    )


def _filter_valid_vectors(
    vectors: DataFrame, is_query: Column, is_candidate: Column, component_type: str
) -> DataFrame:
    squared_length = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{component_type}>").alias("vector"),
        squared_length.alias("squared_length"),
        is_query.alias("is_query"),
        is_candidate.alias("is_candidate"),
    )
    return rows.filter(
        F.isnotnull("vec_id") & (F.col("squared_length") <= MAX_SQUARED_LENGTH)
    )


def _top_n_per_key(
    df: DataFrame, n: int, keys: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Return the first ``n`` rows per key with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Map vectors to unit norm: queries are normalized; candidates share one scale and get an extra component."""

    width: int
    max_squared_length: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        components = pc.list_flatten(vectors).to_numpy()
        matrix = np.zeros((len(vectors), self.width), components.dtype)
        matrix[
            np.arange(self.width) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = components
        return matrix

    def lift_candidates(self, vectors: pa.Array) -> np.ndarray:
        scaled = self.matrix(vectors) / math.sqrt(self.max_squared_length)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        matrix = self.matrix(vectors)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.column_stack(
            [matrix / np.where(norms > 0, norms, 1), np.zeros(len(matrix))]
        )


def _assign_cells(rows: DataFrame, lift, pivots: np.ndarray) -> DataFrame:
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = pairwise_distances(lift(vectors), pivots)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    assignment = F.arrow_udf(find_nearest_pivot, "cell long, distance double")("vector")
    return rows.withColumn("place", assignment).select(
        "row", "vec_id", "vector", "place.*"
    )


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, sphere: _UnitSphereTransform, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates, excluding its own row. ``candidates`` must be sorted by id."""
    query_matrix = sphere.matrix(queries["vector"])
    cand_matrix = sphere.matrix(candidates["vector"])
    score_type = query_matrix.dtype
    if sphere.max_squared_length <= EXACT_IN_DOUBLE:
        query_matrix = query_matrix.astype(float)
        cand_matrix = cand_matrix.astype(float)
    query_rows = queries["row"].to_numpy()
    cand_rows = candidates["row"].to_numpy()

    results = [(np.zeros(0, int),) * 3]
    batch_size = MAX_SCORES_PER_BATCH // max(len(cand_matrix), 1) + 1
    for start in range(0, len(query_matrix) if len(cand_matrix) else 0, batch_size):
        scores = query_matrix[start : start + batch_size] @ cand_matrix.T
        kth = max(len(cand_matrix) - k - 1, 0)
        query_idx, cand_idx = np.nonzero(
            scores >= np.partition(scores, kth, axis=1)[:, [kth]]
        )
        not_self = query_rows[start + query_idx] != cand_rows[cand_idx]
        query_idx = query_idx[not_self]
        cand_idx = cand_idx[not_self]
        cand_idx = cand_idx[np.lexsort((-scores[query_idx, cand_idx], query_idx))]
        in_top_k = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        results.append(
            (
                start + query_idx[in_top_k],
                cand_idx[in_top_k],
                scores[query_idx[in_top_k], cand_idx[in_top_k]],
            )
        )

    query_idx, cand_idx, score = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "row": query_rows[query_idx],
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": candidates["vec_id"].take(cand_idx),
            "score": score.astype(score_type),
        }
    )
